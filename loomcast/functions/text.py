"""Strict parsers for string columns. Malformed input yields null instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegralType

from loomcast.functions.numbers import ColumnOrName, as_column, is_finite
from loomcast.settings import EMBEDDING_SIZE

_DECIMAL_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER_PATTERN = r"^-?\d++\z"
_REAL_PATTERN = rf"^{_DECIMAL_PATTERN}(?:[eE][-+]?\d++)?\z"
_BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"
_RGB_PATTERN = (
    rf"^ *{_DECIMAL_PATTERN} *, *{_DECIMAL_PATTERN} *, *{_DECIMAL_PATTERN} *(?:,|\z)"
)

# `from_json` validates the numbers but accepts null elements and trailing text, so this pattern rejects those.
_NUMBER_ARRAY_PATTERN = r"^[ \t\r\n]*+\[[-+.,eE0-9 \t\r\n]*+\][ \t\r\n]*+\z"

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^;]*+'


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `value` if it satisfies `predicate`, else null. It is evaluated once, however often it is referenced."""
    return F.get(F.filter(F.array(value), predicate), 0)


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`. Whitespace, decimal commas and literals such as `yes` or `NaN` are rejected."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return F.when(text.rlike(_REAL_PATTERN) & is_finite(number), number)
    if isinstance(data_type, BooleanType):
        return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def split_semicolon_fields(line: ColumnOrName) -> Column:
    """Split a semicolon-delimited line into fields. Return null if a quote is unterminated.

    A field that starts with a double quote may contain semicolons and escaped (doubled) quotes.
    """
    line = as_column(line)

    def unquote(field: Column) -> Column:
        quoted_length = F.length(F.regexp_extract(field, f"^{_QUOTED_PATTERN}", 0))
        unescaped = F.replace(
            F.substring(field, 2, quoted_length - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(unescaped, F.substr(field, quoted_length + 1)),
        ).otherwise(field)

    terminated = F.concat(line, F.lit(";"))
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN});"), 1), unquote
    )
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        terminated.rlike(rf"^(?:{_FIELD_PATTERN};)*+\z"), fields
    )


def parse_color_channels(text: ColumnOrName = "color_rgb") -> Column:
    """Parse the first three comma-separated fields as doubles. Return null unless all three are decimal numbers."""
    text = as_column(text)
    return F.when(
        text.rlike(_RGB_PATTERN),
        F.slice(F.split(text, ",", 4), 1, 3).try_cast("array<double>"),
    )


def parse_embedding(
    text: ColumnOrName = "image_embedding", size: int = EMBEDDING_SIZE
) -> Column:
    """Parse a JSON array of exactly `size` finite numbers. Return null for any other input."""
    text = as_column(text)
    parsed = F.from_json(
        F.when(text.rlike(_NUMBER_ARRAY_PATTERN), text), "array<double>"
    )
    return _null_unless(
        parsed,
        lambda vector: (F.array_size(vector) == size)
        & is_finite(F.array_min(vector))
        & is_finite(F.array_max(vector)),
    )
