"""Fixed-band binning and lookups as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.text import col_of


def left_closed_band(c, bands) -> Column:
    """Label of the band [lo, hi) holding the value; NULL outside every band or for NULL."""
    value = col_of(c)
    expr = None
    for label, lo, hi in bands:
        cond = value >= F.lit(lo)
        if hi is not None:
            cond = cond & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def right_closed_band(c, bands) -> Column:
    """Label of the band (lo, hi] holding the value; NULL outside every band or for NULL."""
    value = col_of(c)
    expr = None
    for label, lo, hi in bands:
        cond = value > F.lit(lo)
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def lookup(c, mapping: dict) -> Column:
    """Exact lookup of the value in a literal map; NULL when absent."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))
