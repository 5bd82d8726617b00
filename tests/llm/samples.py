"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = {
    "en": "th he in er an re ing tion ly wh".split(),
    "de": "sch ung keit ü ä ein ich tz pf ge".split(),
    "ru": "ст но ов ра ко ль ни ет ый за".split(),
}
# The operators' intermediate and output column names, plus two names that need escaping.
_CONFLICTING_COLUMNS = (
    """key row node size start shard slot hash_range earlier_ranges gone language
    contamination component line n_tokens payload id a.b x`y""".split()
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    syllables = (
        rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)) for _ in range(n_words)
    )
    return " ".join(map("".join, syllables))


def make_edge_case_rows() -> list[tuple]:
    """Return nulls in each column, empty and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, generate_text(1, 40), "en", "web"),
        (2, None, None, None),
        (3, "", "en", "web"),
        (4, " \t\r\n ", "de", ""),
        (5, generate_text(5, 30_000, "de"), "de", "books"),
        (6, generate_text(1, 40), None, "web"),
        (7, generate_text(7, 60, "ru"), "ru", None),
        (7, generate_text(7, 60, "ru"), "ru", None),
        (8, generate_text(8, 30), "en", "Écrits"),
        (8, generate_text(9, 30), "en", "web"),
        (None, generate_text(10, 50), "en", "web"),
        (-(2**63), "x" * 5000, "en", "web"),
        (2**63 - 1, "İ é ΟΔΟΣ 😀 中文 it's <|endoftext|> 12\x00\x1c3", "en", "books"),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame with ``DOCUMENT_SCHEMA``, null-padding short rows."""
    padded = [(*row, *[None] * (4 - len(row))) for row in rows]
    return create_small_dataframe(spark, padded, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def collect_sorted(rows: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in rows.collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def runs_python(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))
