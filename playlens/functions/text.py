"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, length, lit, substring, when

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` alone removes only spaces.

    `btrim` rescans its character list for each value, which costs several times as much as reading
    the value. It is skipped for strings that start and end with a visible ASCII character.
    """
    text = (col(text) if isinstance(text, str) else text).cast("string")
    starts_visible, ends_visible = (
        substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return when(starts_visible & ends_visible, text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def truncate_label(text: Column, max_length: int) -> Column:
    """Truncate a chart label to `max_length` code points, appending `...` if it was longer."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)
