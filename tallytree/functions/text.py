"""Column functions for cleaning user-entered text and formatting text for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallytree.functions.columns import ColumnOrName, as_column

# The characters with the Unicode property White_Space. Spark's ``trim`` removes U+0020 only.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(column: str) -> Column:
    """Trim leading and trailing whitespace from a column; null becomes ''.

    Most values are empty, or start and end with a visible ASCII character. Checking those two
    bytes first is several times faster than trimming every value.
    """
    edge_bytes = f"substr(binary(`{column}`), 1, 1), substr(binary(`{column}`), -1, 1)"
    is_trimmed = F.expr(
        f"`{column}` = '' OR least({edge_bytes}) > X'20' AND greatest({edge_bytes}) < X'7F'"
    )
    return F.when(is_trimmed, F.col(column)).otherwise(
        F.btrim(or_empty(column), F.lit(WHITE_SPACE))
    )


def parse_yes_flag(column: str) -> Column:
    """Return true if a user-entered flag starts with y or Y. A missing value is false."""
    return F.substring(strip(column), 1, 1).isin("y", "Y")


def escape_newlines(text: ColumnOrName) -> Column:
    """Escape line breaks so that a log entry cannot span multiple lines."""
    text = as_column(text)
    for line_break, escaped in (("\r", r"\r"), ("\n", r"\n")):
        text = F.replace(text, F.lit(line_break), F.lit(escaped))
    return text
