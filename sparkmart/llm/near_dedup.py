"""Near-duplicate document detection using LSH over SetSketch registers.

Each document's word shingles are sketched, and exact duplicates collapse into one node. Nodes that
match on a whole band of registers become candidates. Before the texts are joined, a joint
likelihood test on the registers filters out pairs that cannot be similar enough. Every remaining
match is verified on the full shingle sets, so there are no false positives. With the default bands,
the false negative rate is 1 in 10,000 at the threshold and 1 in three million at similarity 0.8.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm import linking, setsketch
from sparkmart.llm.arrays import get_list_offsets, hash_windows, build_window_sets
from sparkmart.llm.frames import (
    column,
    row_key,
    unique_column_name,
    text_of,
    working_tables,
)
from sparkmart.operators.components import relabel
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.sources.scratch import stage as stage_result

# Drop a candidate if the log-likelihood at the threshold is this far below that at the estimate.
# This equals six standard errors, which rejects about one true match in a billion.
_LOG_LIKELIHOOD_RATIO_CUTOFF = 18.0


class LshConfig(NamedTuple):
    """Jaccard similarity threshold, word shingle size and LSH banding parameters."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    bands: int = 64
    band_registers: int = 7


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's shingle set, padding short texts with empty words (never real words)."""
    padded = [tokens + [b""] * (width - len(tokens)) for tokens in map(_words, texts)]
    words = pa.array(padded, pa.list_(pa.binary()))
    return build_window_sets(words.flatten(), np.diff(get_list_offsets(words)), width)


def _sketch_text(text: Column, width: int, num_registers: int) -> Column:
    @F.arrow_udf("n_shingles bigint, registers binary")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, sketches = [], []
        for text in texts:
            hashes = np.fromiter(
                map(xxh3_64_intdigest, _words(text.as_py())), np.uint64
            )
            shingles = np.sort(hash_windows(hashes, width))
            shingles = np.delete(
                shingles, np.flatnonzero(shingles[1:] == shingles[:-1])
            )
            sizes.append(len(shingles))
            sketches.append(setsketch.sketch(shingles, num_registers).tobytes())
        columns = [pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "registers"])

    return sketch(text)


def _may_reach_threshold(threshold: float) -> Column:
    @F.arrow_udf("boolean")
    def is_candidate(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = left, right
        buffers = (b"".join(side.field("registers").to_pylist()) for side in sides)
        registers = (
            np.frombuffer(data, np.uint8).reshape(len(left), -1) for data in buffers
        )
        sizes = (side.field("n_shingles").to_numpy() for side in sides)
        joint = setsketch.JointLikelihood(*registers, *sizes)
        estimate = joint.estimate()
        log_ratio = joint.log_at(estimate) - joint.log_at(
            np.maximum(estimate, threshold)
        )
        return pa.array(
            (joint.largest >= threshold) & (log_ratio < _LOG_LIKELIHOOD_RATIO_CUTOFF)
        )

    return is_candidate("of_a", "of_b")


def _find_candidate_buckets(
    nodes: DataFrame, config: LshConfig, stage: linking.Step
) -> DataFrame:
    width = config.band_registers
    band_hashes = ", ".join(
        f"xxhash64({band}, substring(registers, {band * width + 1}, {width}))"
        for band in range(config.bands)
    )
    members = nodes.selectExpr("node", f"explode(array({band_hashes})) AS bucket")
    return linking.find_bucket_collisions(members, stage)


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: LshConfig, stage: linking.Step
) -> DataFrame:
    """Find the components of nodes that share a bucket, staging only their texts to verify."""
    collisions = _find_candidate_buckets(nodes, config, stage)
    candidates = stage(nodes.join(collisions.select("node").distinct(), "node"))
    contents = texts.join(candidates.select("key", "node"), "key").dropDuplicates(
        ["key"]
    )

    def prefilter(pairs: DataFrame) -> DataFrame:
        sketches = linking.join_pair_values(
            pairs, candidates.select("node", "n_shingles", "registers")
        )
        return sketches.filter(_may_reach_threshold(float(config.threshold))).select(
            *pairs.columns
        )

    verifier = linking.Similarity(
        partial(_shingles, width=config.shingle_words), config.threshold
    )
    return linking.find_similarity_components(
        collisions, stage(contents.drop("key")), verifier, stage, prefilter
    )


def _label_duplicates(
    docs: DataFrame, config: LshConfig, id_column: str, text_column: str
) -> DataFrame:
    key = row_key(id_column, text_column)
    content = text_of(text_column).cast("binary")
    texts = docs.select(key, column(id_column), content).toDF(
        "key", "doc_id", "content"
    )
    sketch = _sketch_text(
        F.col("content"), config.shingle_words, config.bands * config.band_registers
    )
    sketched = with_columns(
        texts.withColumn("sketch", sketch), digest="unhex(md5(content))"
    )
    with working_tables(docs.sparkSession) as stage:
        sketched = stage(sketched.select("key", "doc_id", "digest", "sketch.*"))
        doc_struct = (
            "struct(doc_id IS NULL AS nameless, doc_id, key, n_shingles, registers)"
        )
        by_digest = sketched.filter("n_shingles > 0").groupBy("digest")
        deduplicated = with_columns(
            by_digest.agg(*named_columns(first=f"min({doc_struct})")),
            node=linking.NODE_ID_EXPR,
        )
        nodes = stage(deduplicated.select("node", "digest", "first.*"))

        labels = _find_components(nodes, texts.drop("doc_id"), config, stage)
        singletons = nodes.selectExpr("digest", "doc_id", "node AS component")
        components = stage(relabel(singletons, labels, "component"))
        canonical_ids = components.groupBy("component").agg(
            *named_columns(smallest="min(doc_id)")
        )
        digest_lookup = SkewAwareJoiner(components, "digest").join(
            components, canonical_ids, ["component"]
        )
        digest_lookup = digest_lookup.select("digest", "smallest")
        joined = SkewAwareJoiner(sketched, "key").join(
            sketched, digest_lookup, ["digest"], "left"
        )
        labelled = with_columns(joined, component_id="coalesce(smallest, doc_id)")
        kept_expr = "doc_id <=> component_id AS kept"
        return stage_result(
            labelled.selectExpr(
                "key", "doc_id", "n_shingles", "component_id", kept_expr
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    config: LshConfig = LshConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, with A to Z lowercased. Each document is represented by
    its distinct shingles, or by a single shingle of all its words if it is too short; texts are
    never truncated. ``component_id`` is the smallest id in the connected component, and that
    document is kept.

    Null or blank texts have no shingles, match nothing and are kept. Duplicate rows get identical
    results. A row with a null id is kept only if all ids in its component are null. Empty input
    yields an empty result.
    """
    return _label_duplicates(docs, config, id_column, text_column).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    config: LshConfig = LshConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows kept by ``find_near_duplicates``, deduplicating repeated rows."""
    key_column = unique_column_name(docs, "key")
    kept_keys = (
        _label_duplicates(docs, config, id_column, text_column)
        .filter("kept")
        .select("key")
        .toDF(key_column)
    )
    keyed = docs.withColumn(key_column, row_key(id_column, text_column))
    return (
        keyed.join(kept_keys, key_column, "left_semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )
