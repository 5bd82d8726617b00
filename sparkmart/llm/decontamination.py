"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

Texts are normalised by lowercasing ASCII letters and splitting on non-alphanumeric ASCII
characters. Every word n-gram of a question or answer becomes a pattern in the automaton, which
scans each document once. Matches are mapped back to character offsets in the original text.
The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparkmart.errors import InputValidationError
from sparkmart.llm.frames import column, text_of

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_MATCH_SCHEMA = """n_words bigint, n_hit bigint, item_ids array<string>,
               spans array<struct<start: bigint, stop: bigint>>"""


def _join_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@dataclass(frozen=True)
class BenchmarkIndex:
    """Normalised benchmark texts and their item ids, split into ``parts`` of one automaton each."""

    parts: Broadcast
    window: int


def index_benchmark(
    items: DataFrame,
    *,
    window: int = 13,
    id_column: str = "item_id",
    text_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 1 << 20,
    max_bytes: int = 128 << 20,
) -> BenchmarkIndex:
    """Index the ``window``-word n-grams of each text column, such as question and answer.

    A shorter text forms a single n-gram, and texts without words are skipped. Duplicate items count
    once. An item with a null id still produces matches but is omitted from ``item_ids``.

    An automaton uses about 600 bytes of Python worker memory per byte of text, so a benchmark over
    ``automaton_bytes`` is split into parts that are matched sequentially, with the same result.
    A benchmark over ``max_bytes`` raises ``InputValidationError`` before it is collected.
    """
    text_col = F.explode(F.array(*map(text_of, text_columns))).alias("text")
    texts = items.select(
        column(id_column).cast("string").alias("item"), text_col
    ).where("text != ''")
    (size,) = texts.selectExpr("sum(octet_length(concat_ws('', item, text)))").first()
    if (size or 0) > max_bytes:
        raise InputValidationError(
            f"the benchmark has {size} bytes, more than max_bytes = {max_bytes}"
        )
    parts, byte_offset = defaultdict(list), 0
    for item_id, text in texts.collect():
        normalised = text.encode().translate(_NORMALISATION_TABLE)
        if not normalised.isspace():
            parts[byte_offset // automaton_bytes].append((item_id, normalised))
            byte_offset += len(normalised)
    return BenchmarkIndex(
        items.sparkSession.sparkContext.broadcast(list(parts.values())), window
    )


def _build_automaton(
    texts: list[tuple[str | None, bytes]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, normalised in texts:
        words = normalised.split()
        length = min(window, len(words))
        for start in range(len(words) - length + 1):
            item_ids_by_ngram[_join_words(words[start : start + length]), length].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for (pattern, length), item_ids in item_ids_by_ngram.items():
        automaton.add_word(pattern, (length, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``(start, stop)`` row per run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _to_character_spans(text: bytes, word_spans: np.ndarray) -> list[tuple[int, int]]:
    """Convert spans of word indices to character spans in the original text."""
    data = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8)
    bounds = _find_true_runs(data != _SPACE)
    byte_spans = np.stack(
        [bounds[word_spans[:, 0], 0], bounds[word_spans[:, 1] - 1, 1]], axis=1
    )
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    return list(
        map(
            tuple,
            (byte_spans - np.searchsorted(continuation_bytes, byte_spans)).tolist(),
        )
    )


def _summarise_matches(text: bytes, normalised: str, matches: list[tuple]) -> tuple:
    """Build a ``_MATCH_SCHEMA`` row from automaton matches, which end at the space after a word."""
    n_words = normalised.count(" ") - 1
    if not matches:
        return n_words, 0, [], []
    end_offsets, payloads = zip(*matches)
    lengths, item_id_sets = zip(*payloads)
    spaces = np.flatnonzero(
        np.frombuffer(normalised.encode("latin-1"), np.uint8) == _SPACE
    )
    stops = np.searchsorted(spaces, end_offsets)
    n_starts, n_stops = (
        np.bincount(idx, minlength=len(spaces)) for idx in (stops - lengths, stops)
    )
    hit_mask = np.cumsum(n_starts - n_stops) > 0
    item_ids = sorted(frozenset().union(*set(item_id_sets)))
    return (
        n_words,
        int(hit_mask.sum()),
        item_ids,
        _to_character_spans(text, _find_true_runs(hit_mask)),
    )


def match_benchmark(index: BenchmarkIndex, text_column: str = "text") -> Column:
    """Return a struct column of ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each text."""
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    arrow_type = to_arrow_type(schema)
    parts = index.parts
    window = index.window

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton_cache = {}
        for batch in batches:
            texts = batch.to_pylist()
            normalised = [
                _join_words(text.translate(_NORMALISATION_TABLE).split())
                for text in texts
            ]
            matches = [[] for _ in texts]
            for part_idx, part in enumerate(parts.value):
                if part_idx not in automaton_cache:
                    automaton_cache.clear()
                    automaton_cache[part_idx] = _build_automaton(part, window)
                for doc_matches, doc_text in zip(matches, normalised):
                    doc_matches.extend(automaton_cache[part_idx].iter(doc_text))
            yield pa.array(
                map(_summarise_matches, texts, normalised, matches), arrow_type
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it for a filter on its result.
    return scan.asNondeterministic()(text_of(text_column).cast("binary"))


def find_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    *,
    min_share: Fraction = Fraction(1, 20),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contamination`` struct column to every row.

    Its fields are ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; the
    ``item_ids`` of those n-grams, as sorted strings; the ``spans`` of matched words, as 0-based,
    end-exclusive character offsets; and ``contaminated``, true if there is a match and
    ``n_hit / n_words`` is at least ``min_share``. Null and empty texts have no words, and long texts
    are scanned in full. Rows are evaluated independently, including duplicates, and empty input
    produces empty output.
    """
    stats = F.col("contamination")
    meets_threshold = (
        stats["n_hit"] * min_share.denominator >= stats["n_words"] * min_share.numerator
    )
    flagged_stats = stats.withField(
        "contaminated", (stats["n_hit"] > 0) & meets_threshold
    )
    scanned_df = docs.withColumn("contamination", match_benchmark(index, text_column))
    return scanned_df.withColumn("contamination", flagged_stats)


def drop_contaminated(
    docs: DataFrame,
    index: BenchmarkIndex,
    *,
    min_share: Fraction = Fraction(1, 20),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    nested_df = docs.select(
        F.struct("*").alias("row"), column(text_column).alias("text")
    )
    flagged_df = find_contamination(nested_df, index, min_share=min_share)
    return flagged_df.where("NOT contamination.contaminated").select("row.*")
