"""Field-level parsing and formatting of CSV lines.

Spark's CSV reader hides or mishandles malformed data in logger files: it can't distinguish missing
fields from empty ones, applies one header to all files, and parses ``1d`` or ``0x1p3`` as numbers.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.numeric import finite_or_null

# A quote is special only at the start of a field. An unclosed quote extends to the end of the line.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = f',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = f'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'

# Non-decimal syntax that a cast to double accepts: type suffixes, hexadecimal and surrounding control characters.
_INVALID_NUMERIC_CHARS = r"[dDfFxX\x00-\x1f]"


def split_csv_line(line: str) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes use a plain split."""

    def unquote(cell: Column) -> Column:
        content = F.replace(
            F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        remainder = F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 2)
        return F.when(cell.startswith('"'), F.concat(content, remainder)).otherwise(
            cell
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    has_quote = F.contains(line, F.lit('"'))
    return F.when(has_quote, F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def quote_cell(text: Column) -> Column:
    """Format text as a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def append_csv_field(line: str, text: Column) -> Column:
    """Append a field to a CSV line, using minimal quoting throughout. An empty line yields only the new field."""
    requoted = F.array_join(F.transform(split_csv_line(line), quote_cell), ",")
    existing_fields = F.when(F.col(line).rlike('["\r\n]'), requoted).otherwise(
        F.nullif(line, F.lit(""))
    )
    return F.concat_ws(",", existing_fields, quote_cell(text))


def is_unreadable(cell: Column) -> Column:
    """Check whether a field has non-space content that ``with_numeric_columns`` cannot parse as a number."""
    is_number = ~cell.rlike(_INVALID_NUMERIC_CHARS) & (
        F.abs(cell.try_cast("double")) < math.inf
    ).eqNullSafe(True)
    return (F.trim(cell) != "") & ~is_number


def with_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``cells`` column containing the fields parsed from ``line_text``."""
    return lines_df.withColumn("cells", split_csv_line("line_text"))


def with_numeric_columns(lines_df: DataFrame, indices: Mapping[str, str]) -> DataFrame:
    """Add a double column for each entry of ``indices``, which maps column names to SQL field index expressions.

    Fields must be finite ASCII decimals, optionally padded with spaces; anything else becomes null. Most lines
    contain no characters that a cast would wrongly accept, so they skip per-field validation.
    """
    validated = F.transform(
        "cells", lambda cell: F.when(~cell.rlike(_INVALID_NUMERIC_CHARS), cell)
    )
    fields = F.when(
        F.col("line_text").rlike(_INVALID_NUMERIC_CHARS), validated
    ).otherwise(F.col("cells"))
    columns = {
        name: F.expr(f"try_cast(nullif(get(_numerals, {idx}), '') as double)")
        for name, idx in indices.items()
    }
    parsed_df = (
        lines_df.withColumn("_numerals", fields).withColumns(columns).drop("_numerals")
    )
    return parsed_df.withColumns({name: finite_or_null(name) for name in indices})
