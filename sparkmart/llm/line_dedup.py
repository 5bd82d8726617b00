"""Exact and near-duplicate line removal using MinHash LSH.

Identical lines are grouped into one node. Its signature hashes each character shingle once: the
hash selects a bin, and each bin keeps its minimum (Li, Owen and Zhang, "One permutation hashing",
NIPS 2012). Nodes that collide in an LSH band are verified against their full shingle sets, matching
pairs are merged into connected components, and the first line of each component is kept. With the
default bands, recall is 99% for pairs exactly at the threshold and 99.998% at similarity 0.9. No
step runs Python on the executors.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import batched
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm import linking
from sparkmart.llm.arrays import build_window_sets
from sparkmart.llm.frames import column, row_key, unique_column_name, working_tables
from sparkmart.llm.sql_similarity import SqlSimilarity
from sparkmart.operators.components import relabel
from sparkmart.operators.salting import SkewAwareJoiner, get_hot_keys_from_counts
from sparkmart.session import session_settings
from sparkmart.sources.scratch import stage as stage_result

_LINE_KEY = {"hash_1": "xxhash64(line)", "hash_2": "xxhash64(1, line)"}
# The staging tables store hashes, so Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Fixed-width UTF-32 allows constant-time slicing; UTF-8 needs a scan from the start of the line.
_CHAR_BYTES = 4
# Consecutive shingles are batched into one row, so a line's bins are updated once per batch.
_SHINGLE_COLUMNS = [f"shingle_{i}" for i in range(32)]
# Number of bins probed to fill an empty bin, which usually avoids scanning all of them.
_DENSIFICATION_PROBES = 4
# Signature sums cannot overflow. Expressions built under this config skip ANSI overflow checks.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}


def _build_shingle_sets(lines: list[str], chars: int) -> list[np.ndarray]:
    """Build each line's set of shingle ids in memory. ``_shingle_set`` is the SQL counterpart."""
    padded_lines = [line.ljust(chars, "\n") for line in lines]
    code_points = np.frombuffer("".join(padded_lines).encode("utf-32-le"), np.uint32)
    return build_window_sets(
        pa.array(code_points), np.array(list(map(len, padded_lines))), chars
    )


def _encode_utf32(line: str, chars: int) -> str:
    """Return SQL that encodes a line as UTF-32, padded with newlines to at least one shingle."""
    pad_length = f"{chars} - length(left({line}, {chars}))"
    return rf"encode(concat({line}, repeat('\n', {pad_length})), 'UTF-32')"


def _last_shingle_start(encoded_line: str, chars: int) -> str:
    return f"greatest(length({encoded_line}) - {chars * _CHAR_BYTES - 1}, 1)"


def _shingle_set(line: str, chars: int) -> str:
    """Return SQL for the distinct 64-bit hashes of a line's shingles.

    The encoded line is bound to the lambda variable ``own`` so that it is only encoded once.
    """
    shingle_hash = f"xxhash64(substring(own, start, {chars * _CHAR_BYTES}))"
    starts = f"sequence(1, {_last_shingle_start('own', chars)}, {_CHAR_BYTES})"
    hashes = f"transform({starts}, start -> {shingle_hash})"
    return f"array_distinct(transform(array({_encode_utf32(line, chars)}), own -> {hashes})[0])"


def _lines(texts_df: DataFrame) -> DataFrame:
    """Explode texts into non-blank lines, each with its position (``place``) and two hashes."""
    exploded_df = texts_df.selectExpr(
        "doc_id", "key", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    lines_df = exploded_df.filter(r"ascii(line) > 32 OR line RLIKE '\\S'").selectExpr(
        "struct(doc_id, key, line_no) AS place", "trim(line) AS line"
    )
    return with_columns(lines_df, **_LINE_KEY)


def _explode_shingle_hashes(lines: DataFrame, chars: int) -> DataFrame:
    """Explode each ``line`` into rows of shingle hashes, padding the last with the final hash."""
    encoded_df = with_columns(lines, line=_encode_utf32("line", chars))
    last_start = _last_shingle_start("line", chars)
    # The generator must reference the line, otherwise Spark re-encodes it for every batch.
    batches_df = encoded_df.selectExpr(
        "*",
        f"explode(sequence(1, {last_start}, {len(_SHINGLE_COLUMNS) * _CHAR_BYTES})) AS at",
    )
    starts = (
        f"least(at + {i * _CHAR_BYTES}, last)" for i in range(len(_SHINGLE_COLUMNS))
    )
    hashes = (
        f"hash(substring(line, {start}, {chars * _CHAR_BYTES}))" for start in starts
    )
    return with_columns(
        with_columns(batches_df, last=last_start), **dict(zip(_SHINGLE_COLUMNS, hashes))
    ).drop("line", "last", "at")


def _with_column_codegen_split(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column via a generator to force a new method in whole-stage codegen.

    The JVM does not JIT-compile methods over 8,000 bytes, which makes computing signatures many
    times slower.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")


def _bin_index(hash_expr: str, num_bins: int) -> str:
    """Return SQL that maps a 32-bit hash to one of ``num_bins`` equal-width, ascending bins."""
    return f"shiftright(({hash_expr} + {1 << 31}L) * {num_bins}, 32)"


def _compute_bin_minima(batches_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute each line's minimum hash per bin as ``bin_0``, ``bin_1``, etc. Empty bins are null.

    In a sorted batch, the index of a bin's minimum equals the number of hashes in lower bins. To
    count these without comparing every hash to every bin, the batch's bin indices are bit-packed
    into a few 64-bit words. One subtraction then sets the high bit of each field with a lower index.
    """
    bit_width = (num_bins - 1).bit_length() + 1
    word_columns = {
        f"packed_{n}": cols
        for n, cols in enumerate(batched(_SHINGLE_COLUMNS, 63 // bit_width))
    }
    word_exprs = {
        name: " + ".join(
            f"shiftleft({_bin_index(c, num_bins)}, {bit_width * n})"
            for n, c in enumerate(cols)
        )
        for name, cols in word_columns.items()
    }

    def count_below_bin(word: str, bin_index: int) -> str:
        low_bits = sum(1 << bit_width * n for n in range(len(word_columns[word])))
        high_bit = 1 << bit_width - 1
        return f"bit_count(({low_bits * (high_bit - 1 + bin_index)}L - {word}) & {low_bits * high_bit}L)"

    min_exprs = {
        f"bin_{n}": f"min(get(run, {' + '.join(count_below_bin(word, n) for word in word_columns)}))"
        for n in range(num_bins)
    }
    sorted_df = _with_column_codegen_split(
        batches_df, "run", f"sort_array(array({', '.join(_SHINGLE_COLUMNS)}))"
    )
    minima_df = (
        with_columns(sorted_df, **word_exprs)
        .groupBy(*batches_df.drop(*_SHINGLE_COLUMNS).columns)
        .agg(*named_columns(**min_exprs))
    )
    upper_bounds = {
        name: ((n + 1 << 32) - 1) // num_bins - (1 << 31)
        for n, name in enumerate(min_exprs)
    }
    return with_columns(
        minima_df,
        **{c: f"if({c} <= {bound}, {c}, NULL)" for c, bound in upper_bounds.items()},
    )


def _densify_bin(bin_index: int, num_bins: int) -> str:
    """Return SQL for a bin's densified value.

    An empty bin copies the first non-empty bin in a random probe order seeded by its index.
    See Shrivastava, "Optimal densification for fast and accurate minwise hashing", ICML 2017.
    """
    probe_order = [
        bin_index,
        *Random(bin_index).sample(
            range(num_bins), min(_DENSIFICATION_PROBES, num_bins)
        ),
    ]
    rank_lambda = (
        f"(own, lender) -> own + shiftleft(bigint(hash({bin_index}, lender)), 31)"
    )
    return f"coalesce({', '.join(f'bin_{n}' for n in probe_order)}, array_min(transform(bins, {rank_lambda})))"


def _build_lsh_nodes(
    lines: DataFrame, chars: int, bands: int, band_bins: int
) -> DataFrame:
    """Return one row per distinct line with its ``node`` id, ``count`` and ``buckets`` struct."""
    num_bins = bands * band_bins
    bin_exprs = (_densify_bin(bin_index, num_bins) for bin_index in range(num_bins))
    buckets_sql = ", ".join(
        f"xxhash64({band}, {', '.join(band_exprs)}) AS band_{band}"
        for band, band_exprs in enumerate(batched(bin_exprs, band_bins))
    )
    distinct_df = lines.groupBy(*_LINE_KEY).agg(
        *named_columns(count="count(*)", line="first(line)")
    )
    with session_settings(lines.sparkSession, _ANSI_DISABLED_CONF):
        minima_df = _compute_bin_minima(
            _explode_shingle_hashes(distinct_df, chars), num_bins
        )
    bins_df = _with_column_codegen_split(
        minima_df, "bins", f"array({', '.join(f'bin_{n}' for n in range(num_bins))})"
    )
    return bins_df.select(
        *_LINE_KEY,
        "count",
        *named_columns(buckets=f"struct({buckets_sql})", node=linking.NODE_ID_EXPR),
    )


def find_duplicate_lines(
    docs_df: DataFrame,
    *,
    threshold: Fraction = Fraction(4, 5),
    shingle_chars: int = 8,
    bands: int = 12,
    band_bins: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the positions of each duplicate line (``place``) and its retained line (``keeper``).

    A position contains ``doc_id`` and the 0-based ``line_no``. The smallest position in each
    connected component is retained. Text is split on newlines, and whole lines are compared after
    trimming spaces; blank lines are ignored. Two lines match if their sets of ``shingle_chars``
    character shingles have a Jaccard similarity of at least ``threshold``. A line shorter than
    ``shingle_chars`` is treated as a single shingle.
    """
    texts_df = docs_df.select(
        column(id_column), row_key(id_column, text_column), column(text_column)
    )
    lines_df = _lines(texts_df.toDF("doc_id", "key", "text"))
    spark = docs_df.sparkSession
    join_keys = list(_LINE_KEY)
    with working_tables(spark) as stage, session_settings(
        spark, _NO_DICTIONARY_OPTIONS
    ):
        nodes_df = stage(_build_lsh_nodes(lines_df, shingle_chars, bands, band_bins))
        buckets_df = nodes_df.selectExpr("node", "explode(array(buckets.*)) AS bucket")
        collisions_df = linking.find_bucket_collisions(buckets_df, stage)

        colliding_nodes_df = collisions_df.selectExpr(
            "node", "true AS collides"
        ).distinct()
        flagged_df = nodes_df.drop("buckets").join(
            colliding_nodes_df.hint("shuffle_hash"), "node", "left"
        )
        candidates_df = stage(flagged_df.filter("count > 1 OR collides"))
        joiner = SkewAwareJoiner(
            lines_df, "place", get_hot_keys_from_counts(candidates_df, join_keys)
        )
        occurrences_df = joiner.join(
            lines_df, candidates_df.hint("shuffle_hash"), join_keys
        )
        occurrences_df = stage(
            occurrences_df.selectExpr(
                "node", "place", "if(collides, line, NULL) AS content"
            )
        )
        content_df = stage(
            occurrences_df.filter("content IS NOT NULL")
            .select("node", "content")
            .distinct()
        )

        similarity = SqlSimilarity(
            partial(_shingle_set, chars=shingle_chars), threshold
        )
        labels = linking.find_similarity_components(
            collisions_df, content_df, similarity, stage
        )
        components_df = stage(
            relabel(
                occurrences_df.selectExpr("place", "node AS component"),
                labels,
                "component",
            )
        )
        canonical_df = components_df.groupBy("component").agg(
            *named_columns(keeper="min(place)")
        )
        joined_df = SkewAwareJoiner(components_df, "place").join(
            components_df, canonical_df, ["component"]
        )
        return stage_result(
            joined_df.filter("place != keeper").select("place", "keeper")
        )


def drop_duplicate_lines(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` and add an ``n_lines_removed`` column.

    All rows are preserved. A text with every line removed becomes an empty string; null and empty
    texts are unchanged. Rows with the same id and text are treated as one document and get
    identical results. Null ids sort first. Empty input returns an empty result.
    """
    key_col = unique_column_name(docs_df, "key")
    removed_col = unique_column_name(docs_df, "gone")
    duplicates_df = find_duplicate_lines(
        docs_df, id_column=id_column, text_column=text_column, **options
    )
    removals_df = duplicates_df.groupBy(F.col("place.key").alias(key_col)).agg(
        F.collect_set("place.line_no").alias(removed_col)
    )

    def concat_retained_lines(lines):
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_col
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    text = column(text_column)
    deduplicated_text = F.transform(
        F.array(F.split(text, "\n")), concat_retained_lines
    )[0]
    column_updates = {
        text_column: F.when(F.isnull(removed_col), text).otherwise(deduplicated_text),
        "n_lines_removed": F.coalesce(F.array_size(removed_col), F.lit(0)).cast(
            "bigint"
        ),
    }
    keyed_df = docs_df.withColumn(key_col, row_key(id_column, text_column))
    joined_df = keyed_df.join(removals_df.hint("shuffle_hash"), key_col, "left")
    return joined_df.withColumns(column_updates).drop(key_col, removed_col)
