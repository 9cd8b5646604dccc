"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: ASCII space, tab, line
# feed, vertical tab, form feed, carriage return and the ideographic space
# U+3000 that full-width input methods produce.
WHITE_SPACE = " \t\n\x0b\f\r\u3000"
# The same as a class of a Java regular expression.
WHITE_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r\\u3000]"

# Patient id used by the desks for patients not yet identified.
PLACEHOLDER_PATIENT = "P0000000000"


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, U+3000 included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    """NULL for text that is empty (callers trim first)."""
    return F.when(c != "", c)


def trimmed_or_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return blank_to_null(trim_ws(c))
