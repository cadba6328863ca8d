"""Number coercion, price parsing and rounding as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.text import col_of, strip_ends

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Devanagari digits zero to nine, and the ASCII digits they read as.
DEVANAGARI_DIGITS = "०१२३४५६७८९"
ASCII_DIGITS = "0123456789"


#: Values from here on are left out of decimal sums.
DECIMAL_LIMIT = 1e18


def coerce_number(c) -> Column:
    """Text trimmed of whitespace and read as a decimal number; anything else, and NaN, is NULL.

    Numeric input is passed through as a double, with NaN turned into NULL.
    """
    text = strip_ends(col_of(c).cast("string"))
    value = text.try_cast("double")
    return F.when(value.isNotNull() & ~F.isnan(value) & text.rlike(DECIMAL_PATTERN), value)


def parse_price(c) -> Column:
    """The first unsigned decimal in free-text price, after deleting commas and ASCII spaces.

    Devanagari digits read as ASCII digits. Signs, ranges and words are ignored; text without
    digits gives NULL.
    """
    text = F.translate(F.translate(col_of(c), ", ", ""), DEVANAGARI_DIGITS, ASCII_DIGITS)
    found = F.regexp_extract(text, r"([0-9]+(\.[0-9]+)?)", 1)
    return F.when(found != "", found.try_cast("double"))


def round_half_away(c, digits: int) -> Column:
    """Round to ``digits`` decimals with halves away from zero: round(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.round(col_of(c) * F.lit(scale), 0) / F.lit(scale)


def percent(part, whole, digits: int) -> Column:
    """100 * part / whole rounded half away from zero; NULL when whole is zero."""
    return round_half_away(F.try_divide(col_of(part) * F.lit(100.0), col_of(whole)), digits)


def exact_mean(c, digits: int) -> Column:
    """Mean rounded to ``digits`` decimals, halves away from zero, summed exactly.

    Values are summed as decimals, so the result does not depend on the order in which
    partitions are added up and a mean lying exactly on a half rounds the same every time. Only
    a group with a value from ``DECIMAL_LIMIT`` on, which no decimal sum can hold safely, is
    averaged in double precision.
    """
    exact = F.round(F.avg(exact_value(c)), digits).cast("double")
    return F.when(F.max(F.abs(col_of(c))) >= DECIMAL_LIMIT, F.round(F.avg(c), digits)).otherwise(exact)


def exact_value(c) -> Column:
    """The value as a decimal for exact sums, NULL from ``DECIMAL_LIMIT`` on."""
    value = col_of(c)
    return F.when(F.abs(value) < DECIMAL_LIMIT, value).try_cast("decimal(38,9)")


def exact_ratio_mean(total, count, digits: int) -> Column:
    """``total / count`` of exactly summed decimals, rounded half away from zero."""
    return F.round(F.try_divide(col_of(total), col_of(count)), digits).cast("double")
