"""Validate and parse CSV extracts, supplied as one row per file.

Spark's CSV reader cannot detect a file truncated inside a quoted field, and it rewrites quoted
line breaks. The dialect is therefore defined here as patterns for the built-in regex functions.
Groups use possessive quantifiers, so matching runs in linear time without a backtracking stack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.functions.expressions import with_columns, first_matching_label
from sparkmart.schema import FEED

ACCEPTED = "accepted"

_RECORD_END = r"(?:\r?\n|\z)"
_UNQUOTED_TEXT = r"(?:[^,\r\n]+|\r(?!\n))*+"
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
# A field is quoted only if it starts with a quote; text after the closing quote is preserved.
_FIELD = rf'(?>"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_BLANK_FIELD = r'(?:"\p{IsWhite_Space}*+")?+(?:(?!\r?\n)\p{IsWhite_Space})*+'
_BLANK_RECORDS = rf"(?:(?!\z){_BLANK_FIELD}(?:,{_BLANK_FIELD})*+{_RECORD_END})*+"

_HEADER = (
    r"\A\x{FEFF}?" + ",".join(f'(?:{c}|"{c}")' for c in FEED.columns) + _RECORD_END
)
_FULL_RECORD = rf"{_FIELD}(?:,{_FIELD}){{{len(FEED.columns) - 1}}}+"
# Each match consumes one record and any blank records after it. At the first malformed record, the
# match consumes the remaining input and leaves the capture group empty.
_NEXT_RECORD = rf"\G(?!\z)(?:({_FULL_RECORD}){_RECORD_END}{_BLANK_RECORDS}|(?s:.++))"


def _with_records(extracts: DataFrame) -> DataFrame:
    """Add ``status`` and a ``records`` array holding the raw header followed by the data records."""
    records_sql = f"regexp_extract_all(csv_text, r'{_NEXT_RECORD}', 1)"
    # A generator stops the optimizer from re-evaluating the regex in every downstream filter.
    parsed = extracts.selectExpr(
        "*",
        f"explode(array(if(csv_text RLIKE r'{_HEADER}', {records_sql}, NULL))) AS records",
    )
    rejection_rules = {
        "bad_header": "records IS NULL",
        "malformed": "element_at(records, -1) = ''",
        "wrong_count": "declared_rows != size(records) - 1",
    }
    return with_columns(parsed, status=first_matching_label(rejection_rules, ACCEPTED))


def split_extracts(extracts: DataFrame) -> DataFrame:
    """Return each file's ``status``, ``data_rows`` (if parseable), ``sha256`` and content.

    Accepted files have their data in ``records``; rejected files retain their raw ``csv_text``.
    """
    return _with_records(extracts).selectExpr(
        "file_name",
        "status",
        "if(status IN ('bad_header', 'malformed'), NULL, size(records) - 1L) AS data_rows",
        "sha2(csv_text, 256) AS sha256",
        "declared_rows",
        f"if(status = '{ACCEPTED}', NULL, csv_text) AS csv_text",
        f"if(status = '{ACCEPTED}', slice(records, 2, size(records)), NULL) AS records",
    )


def _unquote(field: str) -> str:
    quoted, suffix = (
        f"""regexp_extract({field}, r'(?s)\\A"({_INSIDE_QUOTES})"(.*+)', {group})"""
        for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), replace({quoted}, '""', '"') || {suffix}, {field})"""


def extract_rows(parsed_extracts: DataFrame, *file_columns: str) -> DataFrame:
    """Parse the data records of accepted files into raw string columns named after the feed schema.

    Fields are unquoted and empty fields become null; nothing is trimmed or cast. Each row starts
    with the ``file_columns`` of its source file.
    """
    records = parsed_extracts.selectExpr(*file_columns, "explode(records) AS record")
    fields_sql = f"regexp_extract_all(record || ',', r'\\G({_FIELD}),', 1)"
    values_sql = f"""if(contains(record, '"'), transform({fields_sql}, field -> {_unquote("field")}),
        split(record, ','))"""
    return records.selectExpr(*file_columns, f"{values_sql} AS cells").selectExpr(
        *file_columns,
        *(f"nullif(cells[{i}], '') AS {c}" for i, c in enumerate(FEED.columns)),
    )
