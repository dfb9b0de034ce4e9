"""Parse staged CSV text into records and fields.

Spark's CSV reader does not support per-file headers, expose a record's position in its file, or
distinguish missing fields from empty ones. A change log needs all three, so this module parses
the text with regular expressions instead. The patterns never backtrack: matching takes linear
time and constant stack space regardless of field length.

Dialect: fields are comma-separated; double-quoted fields may contain commas, line breaks and
doubled quotes; lines end in LF or CRLF; empty lines are skipped; whitespace is preserved. A quote
that does not open a field is a literal character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    concat,
    expr,
    greatest,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    split,
    transform,
    when,
)

_QUOTED_PATTERN = r'"(?:(?>[^"]+)|"")*+"'
_LINE_PATTERN = rf'(?:(?>[^"\r\n]+)|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = rf"((?:{_QUOTED_PATTERN})?+(?>[^,]*)),"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_UNQUOTE_SQL = """
    CASE WHEN startswith({field}, '"') AND endswith({field}, '"')
        THEN nullif(replace(substr({field}, 2, length({field}) - 2), '""', '"'), '')
    WHEN {field} != '' THEN {field} END"""


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into its header and records, without line terminators."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 0)


def record_count(text: Column) -> Column:
    """Count the records, excluding the header."""
    return greatest(regexp_count(text, lit(_LINE_PATTERN)) - 1, lit(0)).cast("long")


def header_names(text: Column) -> Column:
    """Return the header's column names in lowercase, or null if there is no header line."""
    header = ltrim(regexp_substr(text, lit(_LINE_PATTERN)), lit(_BYTE_ORDER_MARK))
    return transform(_split_outside_quotes(lower(header)), lambda n: btrim(n, lit('"')))


def split_csv_fields(line: Column) -> Column:
    """Split a record into fields, keeping quotes. Most records have none and use a plain split."""
    return when(line.contains('"'), _split_outside_quotes(line)).otherwise(
        split(line, ",")
    )


def header_index(header: Column, name: Column) -> Column:
    """Return the zero-based index of a column name in the header, or -1 if it is missing."""
    return array_position(header, name).cast("int") - 1


def field_at(fields: str, index: str) -> Column:
    """Return an unquoted :func:`split_csv_fields` value by index, or null if empty or out of range.

    Both arguments are SQL expressions. This is called for every column in a table, and parsing one
    expression is much faster than building a dozen ``Column`` objects.
    """
    return expr(_UNQUOTE_SQL.format(field=f"get({fields}, {index})"))


def fields_at(fields: str, indices: str) -> Column:
    """Return an array of :func:`field_at` values for an array of indices."""
    return expr(
        f"transform({indices}, slot -> {_UNQUOTE_SQL.format(field=f'get({fields}, slot)')})"
    )


def _split_outside_quotes(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1)
