"""Exact token counts, with large documents split across tasks using overlap resynchronisation.

A large text is split into overlapping chunks, and each is encoded independently, with offsets.
Tokens near a split can be wrong, so adjacent chunks are spliced inside their overlap (the seam) at
a provably stable boundary: both start a word (a pre-token) there, and both produce the same ids and
offsets for the three words on either side. The left chunk is correct up to that point, since the
split can only affect its last words. The right chunk is correct from there on, since
pre-tokenization is a stateless left-to-right scan and no token crosses a word boundary. If a seam
has no such boundary, the document is retried with wider overlaps, at worst until it is one chunk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm.arrays import slice_by_bytes
from sparkmart.llm.encoding import DEFAULT_TOKENIZER, BatchEncoder, load_tokenizer
from sparkmart.llm.frames import column, get_shuffle_partitions, text_of
from sparkmart.sources.scratch import stage

_BOUNDARY_CONTEXT_WORDS = 3
_OVERLAP_GROWTH_FACTOR = 8


def _count_unchunked_tokens(batches, tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(tokenizer.value)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            counts = np.diff(encoder.encode(batch["text"][row_slice])[1])
            yield batch[row_slice].select(["doc"]).append_column(
                "n_tokens", pa.array(counts)
            )


def _split_into_chunks(batches, stride: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Chunk texts in Python, because each SQL ``substring`` would rescan the text from its start."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            chunks = [
                (row_index, chunk_index, text[start : start + stride + overlap])
                for row_index, text in enumerate(
                    batch["text"][row_slice].to_pylist(), row_slice.start
                )
                for chunk_index, start in enumerate(
                    range(0, max(len(text) - overlap, 1), stride)
                )
            ]
            row_indices, chunk_indices, texts = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "chunk": chunk_indices,
                    "text": texts,
                }
            )


def _fingerprint_boundaries(
    ids, offsets, word_ids, origin: int, search_range: range
) -> dict[int, int]:
    """Map the context fingerprint of each word boundary in ``search_range`` to its token index."""
    first, stop = (
        bisect_left(offsets, (origin + pos,))
        for pos in (search_range.start, search_range.stop)
    )
    word_starts = [
        i for i in range(max(first, 1), stop) if word_ids[i] != word_ids[i - 1]
    ]
    word_signatures = [
        str(
            [
                (ids[t], offsets[t][0] - origin, offsets[t][1] - origin)
                for t in range(*word_span)
            ]
        )
        for word_span in pairwise(word_starts)
    ]
    index_by_context = {
        "".join(
            word_signatures[i - _BOUNDARY_CONTEXT_WORDS : i + _BOUNDARY_CONTEXT_WORDS]
        ): word_starts[i]
        for i in range(
            _BOUNDARY_CONTEXT_WORDS, len(word_starts) - _BOUNDARY_CONTEXT_WORDS
        )
    }
    return {
        xxh3_64_intdigest(context.encode()) >> 1: index
        for context, index in index_by_context.items()
    }


def _encode_chunk(
    tokenizer: Tokenizer, text: str, stride: int, search_range: range
) -> dict:
    """Return a chunk's token count and how many head or tail tokens to trim at each boundary."""
    encoded = tokenizer.encode(text, add_special_tokens=False)
    token_fields = encoded.ids, encoded.offsets, encoded.word_ids
    tail_boundaries = _fingerprint_boundaries(*token_fields, stride, search_range)
    return {
        "n_tokens": len(encoded),
        "head": _fingerprint_boundaries(*token_fields, 0, search_range),
        "tail": {
            fingerprint: len(encoded) - index
            for fingerprint, index in tail_boundaries.items()
        },
    }


def _count_chunked_tokens(
    texts: DataFrame, tokenizer: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return ``copies`` and ``n_tokens`` (valid only if ``aligned``) for each distinct ``doc``."""
    # A special token split across a chunk edge is mis-tokenized up to its own length from the edge.
    special_tokens = tokenizer.value.get_added_tokens_decoder().values()
    margin = max((len(token.content) for token in special_tokens), default=0)
    search_range = range(margin, overlap - margin)

    @F.arrow_udf("n_tokens bigint, head map<bigint, int>, tail map<bigint, int>")
    def encode(chunks: pa.Array) -> pa.Array:
        trim_map_type = pa.map_(pa.int64(), pa.int32())
        results = [
            _encode_chunk(tokenizer.value, chunk.as_py(), stride, search_range)
            for chunk in chunks
        ]
        return pa.array(
            results,
            pa.struct(
                {"n_tokens": pa.int64(), "head": trim_map_type, "tail": trim_map_type}
            ),
        )

    schema = texts.selectExpr("doc", "bigint(NULL) AS chunk", "text").schema
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, stride=stride, overlap=overlap), schema
    )
    encoded = chunks.repartition(get_shuffle_partitions(texts), "doc", "chunk").select(
        "doc", "chunk", encode("text").alias("own")
    )
    seam_sides = encoded.selectExpr(
        "doc",
        """stack(2, chunk, own.n_tokens, own.head, NULL, chunk + 1, NULL, NULL, own.tail)
           AS (seam, n_tokens, head, tail)""",
    )
    seam_aggs = {
        name: f"any_value({name}, true)" for name in ("n_tokens", "head", "tail")
    }
    seams = seam_sides.groupBy("doc", "seam").agg(
        *named_columns(copies="count(n_tokens)", **seam_aggs)
    )
    splice_key = "array_min(array_intersect(map_keys(tail), map_keys(head)))"
    double_counted = f"if(seam = 0, 0, try_element_at(tail, {splice_key}) + try_element_at(head, {splice_key}))"
    doc_aggs = named_columns(
        copies="max(copies)",
        aligned="every(twice IS NOT NULL)",
        n_tokens="sum(n_tokens - twice)",
    )
    return (
        with_columns(seams.filter("copies > 0"), twice=double_counted)
        .groupBy("doc")
        .agg(*doc_aggs)
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching whole-text tokenization.

    No special tokens are added. For texts over ``chunk_chars`` bytes, ``overlap`` is the width at
    which the chunks aligned; it is null for other texts, which are not chunked. A null or empty
    text has 0 tokens. Duplicate rows and null ids are preserved. Empty input gives an empty result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no wider than a chunk")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer)
    )
    text = text_of(text_column)
    doc_key = F.struct(
        column(id_column).alias("doc_id"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.xxhash64(text).alias("content"),
    )
    texts = docs.select(doc_key.alias("doc"), text.alias("text"))
    needs_chunking = F.col("doc.n_bytes") > chunk_chars
    schema = texts.selectExpr("doc", "bigint(NULL) AS n_tokens").schema
    unchunked_counts = texts.filter(~needs_chunking).mapInArrow(
        partial(_count_unchunked_tokens, tokenizer=broadcast_tokenizer), schema
    )
    results = [with_columns(unchunked_counts, overlap="bigint(NULL)")]

    pending = texts.filter(needs_chunking)
    overlap = overlap_chars
    while True:
        chunked_counts = stage(
            _count_chunked_tokens(
                pending, broadcast_tokenizer, max(chunk_chars, overlap), overlap
            )
        )
        aligned = chunked_counts.filter("aligned").selectExpr(
            "*", "explode(sequence(1, copies))"
        )
        results.append(aligned.selectExpr("doc", "n_tokens", f"{overlap}L AS overlap"))
        unaligned = chunked_counts.filter("NOT aligned")
        if unaligned.isEmpty():
            all_counts = reduce(DataFrame.unionByName, results)
            return all_counts.select("doc.doc_id", "doc.n_bytes", "n_tokens", "overlap")
        pending = texts.filter(needs_chunking).join(unaligned, "doc", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR
