"""Whitespace and text normalisation as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode whitespace character plus the ASCII separators U+001C..U+001F, written out so
# the same class works in Java regular expressions and in RE2.
WS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


# The same characters as a plain string, for native trimming.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ends(c) -> Column:
    """Remove leading and trailing whitespace (any Unicode whitespace); NULL stays NULL."""
    return F.trim(col_of(c), F.lit(WS_CHARS))


def clean_text(c) -> Column:
    """Collapse whitespace runs to one space and trim; NULL becomes the empty string."""
    collapsed = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), f"{WS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def fill_and_strip(c) -> Column:
    """NULL becomes the empty string; the ends are stripped; inner text is kept."""
    return strip_ends(F.coalesce(col_of(c), F.lit("")))


def split_words(c) -> Column:
    """Split text on whitespace runs, dropping the empty pieces at the ends."""
    return F.filter(F.split(col_of(c), f"{WS}+"), lambda w: w != "")
