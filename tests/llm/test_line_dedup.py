"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import re
from fractions import Fraction
from functools import partial
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrameWriter

from sparkmart.llm import line_dedup, linking
from sparkmart.llm.frames import working_tables
from sparkmart.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from sparkmart.llm.sql_similarity import SqlSimilarity
from sparkmart.session import session_settings
from sparkmart.sources.tables import create_small_dataframe
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    runs_python,
    collect_sorted,
)
from tests.llm.test_linking import brute_force_components


def shingles(line: str) -> set[str]:
    line = line.strip(" ")
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_dedup(rows) -> list[tuple]:
    lines = {doc_id: text.split("\n") for doc_id, text in rows}
    indexed_lines = (
        (i, line_no, line)
        for i, doc_lines in lines.items()
        for line_no, line in enumerate(doc_lines)
    )
    sets = {
        (i, line_no): shingles(line)
        for i, line_no, line in indexed_lines
        if line.strip()
    }
    canonical = brute_force_components(
        sets, lambda a, b: similarity(sets[a], sets[b]) >= 0.8
    )
    duplicates = {position for position in canonical if canonical[position] != position}
    deduped = {
        i: [x for n, x in enumerate(doc_lines) if (i, n) not in duplicates]
        for i, doc_lines in lines.items()
    }
    return sort_rows(
        (i, "\n".join(deduped[i]), len(lines[i]) - len(deduped[i])) for i in lines
    )


def test_exact_fuzzy_and_transitive_duplicates_match_brute_force(spark):
    rng = Random(0)
    base_text = generate_text(0, 200, "ru")
    pool = [generate_text(seed, rng.choice([1, 4, 15, 40])) for seed in range(1, 90)]
    pool += [
        f"{line[:pos]}😀{line[pos + 1 :]}"
        for line in pool
        for pos in (0, len(line) // 2)
    ]
    pool += [base_text[start : start + 200] for start in range(0, 600, 10)]
    pool += ["", " \t", "\r", "ok", " ok ", "OK", "=" * 20, "=" * 300]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for n in range(150)]
    deduped_df = drop_duplicate_lines(documents(spark, rows).select("doc_id", "text"))
    assert collect_sorted(deduped_df) == brute_force_dedup(rows)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    lines = [
        f"{Random(seed).getrandbits(4 * (30 + seed % 300)):x}" for seed in range(1500)
    ]
    pairs = [(line, line[: 7 + round((len(line) - 7) * 0.802)]) for line in lines]
    expected_ids = {
        n for n, pair in enumerate(pairs) if similarity(*map(shingles, pair)) >= 0.8
    }
    duplicates = find_duplicate_lines(
        documents(spark, enumerate(map("\n".join, pairs)))
    ).collect()
    assert 500 < len(expected_ids) < 1400
    assert all((row.place.line_no, row.keeper.line_no) == (1, 0) for row in duplicates)
    assert {row.place.doc_id for row in duplicates} <= expected_ids
    assert len(duplicates) >= 0.98 * len(expected_ids)


def test_removes_only_duplicate_lines_from_edge_case_rows(odd_docs, no_docs):
    deduped_df = drop_duplicate_lines(odd_docs)
    expected = (
        (6, "", 1) if i == 6 else (i, text, 0) for i, text, *_ in make_edge_case_rows()
    )
    assert collect_sorted(
        deduped_df.select("doc_id", "text", "n_lines_removed")
    ) == sort_rows(expected)
    assert collect_sorted(deduped_df.drop("text", "n_lines_removed")) == collect_sorted(
        odd_docs.drop("text")
    )
    assert drop_duplicate_lines(no_docs).isEmpty()


def test_no_stage_uses_python_udfs(spark, monkeypatch):
    stage_uses_python = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        stage_uses_python.append(runs_python(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    deduped_df = drop_duplicate_lines(
        documents(spark, [(n, f"{generate_text(0, 40)} {n}") for n in range(3)])
    )
    assert collect_sorted(deduped_df.select("doc_id", "n_lines_removed")) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]
    assert (
        stage_uses_python and not any(stage_uses_python) and not runs_python(deduped_df)
    )


def test_sql_pair_and_tile_verification_matches_in_memory_similarity(spark):
    rng = Random(0)
    base_text = generate_text(0, 600, "ru")
    threshold = Fraction(1, 2)
    lines = ["".join(rng.choices("a😀", k=rng.randint(1, 12))) for _ in range(60)]
    lines += [base_text[start : start + 3000] for start in range(0, 1500, 250)]
    pairs = list(combinations(range(len(lines)), 2))
    sides = (pa.array([lines[node] for node in side]) for side in zip(*pairs))
    matches = linking.Similarity(
        partial(line_dedup._build_shingle_sets, chars=5), threshold
    ).judge(*sides)
    expected = sort_rows(pair for pair, is_match in zip(pairs, matches) if is_match)
    assert 10 < len(expected) < 200

    similarity = SqlSimilarity(partial(line_dedup._shingle_set, chars=5), threshold)
    contents_df = create_small_dataframe(
        spark, enumerate(lines), "node bigint, content string"
    )
    candidates_df = create_small_dataframe(spark, pairs, "a bigint, b bigint")
    assert (
        collect_sorted(similarity.similar_pairs(candidates_df, contents_df)) == expected
    )
    tile_df = contents_df.selectExpr(
        "array(0L) AS tile", "node", "node AS component", "true AS asks"
    )
    with working_tables(spark) as stage:
        assert (
            collect_sorted(similarity.links_in_tiles(tile_df, contents_df, stage))
            == expected
        )


def test_large_cluster_with_dissimilar_pivot_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_similar_pairs = SqlSimilarity.similar_pairs

    def spy_similar_pairs(similarity, pairs_df, contents_df):
        pair_counts.append(pairs_df.count())
        return original_similar_pairs(similarity, pairs_df, contents_df)

    monkeypatch.setattr(SqlSimilarity, "similar_pairs", spy_similar_pairs)
    # The second-to-last text matches exactly one cluster member; the last matches none.
    texts = ["stranger", *(f"a b c {n}" for n in range(500)), "a b 7 z", "a b x y"]
    contents_df = create_small_dataframe(
        spark, enumerate(texts), "node bigint, content string"
    )
    similarity = SqlSimilarity(lambda text: f"split({text}, ' ')", Fraction(1, 2))
    with working_tables(spark) as stage:
        collisions_df = contents_df.selectExpr("0L AS bucket", "node")
        labels = dict(
            linking.find_similarity_components(
                collisions_df, contents_df, similarity, stage
            ).collect()
        )
    assert {node for node in labels if labels[node] == labels[1]} == set(range(1, 502))
    assert len(set(labels.values())) == 3
    assert sum(pair_counts) < 30 * len(texts)


def test_each_bin_keeps_minimum_of_its_shingle_hashes(spark):
    texts = [
        "ok",
        "=" * 300,
        *(generate_text(n_words, n_words, "ru") for n_words in (1, 5, 20, 400)),
    ]
    lines_df = create_small_dataframe(
        spark, enumerate(texts), "number int, line string"
    )
    with working_tables(spark) as stage:
        hashes_df = stage(line_dedup._explode_shingle_hashes(lines_df, 8))
        expected = [{} for _ in texts]
        for line_no, *hashes in hashes_df.collect():
            for hash_value in hashes:
                bin_id = (hash_value + 2**31) * 60 // 2**32
                expected[line_no][bin_id] = min(
                    hash_value, expected[line_no].get(bin_id, hash_value)
                )
        actual = collect_sorted(line_dedup._compute_bin_minima(hashes_df, 60))
    assert actual == [
        (line_no, *map(minima.get, range(60)))
        for line_no, minima in enumerate(expected)
    ]


def test_signature_codegen_stays_within_jit_method_size_limit(spark, capsys):
    texts_df = create_small_dataframe(
        spark, [(0, 0, "a line")], "doc_id int, key int, text string"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._build_lsh_nodes(line_dedup._lines(texts_df), 8, 12, 5).explain(
            "codegen"
        )
    sizes = list(
        map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out))
    )
    assert 0 < min(sizes) and max(sizes) <= 8000
