"""CSV line handling as Spark column expressions.

Export files are stored one line per row, so parsing a line must be an
expression over a string column: a single linear regular-expression pass
splits the fields, and higher-order functions unquote them.  Nothing here
leaves the JVM, so it stays inside whole-stage code generation wherever Spark
supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
# One field, preceded by its comma: a double-quoted field ("" is a quote) or
# any run of non-comma characters.  The line is given a leading comma so that
# every field, the first one included, starts with a comma.  A quoted field is
# read in runs up to the next quote, not one character at a time.
FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*"|[^,]*+)'
# The first two fields of a line, read the way FIELD_PATTERN reads them:
# characters between a field and the next comma are skipped.  The atomic
# group commits to a quoted first field as the split does, and possessive
# quantifiers keep it linear.  Group 1 is the second field, "" if absent.
SECOND_FIELD_PATTERN = r'^(?>"[^"]*+(?:""[^"]*+)*+"|[^,]*+)[^,]*+,("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
# A decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Exactly four digits: a year label in a header.
YEAR_PATTERN = r"^[0-9]{4}$"
BLANK_PATTERN = r"^\s*$"


# A leading byte-order mark or one final carriage return.
_EDGE_PATTERN = "^\ufeff|\r\\z"


def strip_line(text: Column) -> Column:
    """Remove one final carriage return and one leading byte-order mark."""
    # Most lines have neither, and looking at both ends is much cheaper than searching the line.
    edged = text.startswith(BOM) | text.endswith("\r")
    return F.when(edged, F.regexp_replace(text, _EDGE_PATTERN, "")).otherwise(text)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into its unquoted field texts (array<string>).

    A trailing comma gives a last empty field, as it gives an unnamed last
    column to a CSV reader.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def second_field_raw(line: Column) -> Column:
    """The second field of a line, still quoted, without splitting all of it."""
    return F.regexp_extract(line, SECOND_FIELD_PATTERN, 1)


def unquote(field_text: Column) -> Column:
    """A field's text without its surrounding quotes, with "" read as a quote."""
    return _unquote(field_text)


def field(fields: Column, position: int | Column) -> Column:
    """The 1-based field, null when the line has fewer fields."""
    pos = F.lit(position) if isinstance(position, int) else position
    return F.try_element_at(fields, pos)


def parse_number(cell: Column, kind: str = "double") -> Column:
    """A cell as a number of type ``kind``: null for empty, "..", or anything not a number."""
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast(kind))


def is_blank(cell: Column) -> Column:
    """True for a null, empty or white-space-only text."""
    return cell.isNull() | cell.rlike(BLANK_PATTERN)
