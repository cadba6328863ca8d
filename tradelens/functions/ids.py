"""Content-hash identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.defaults import LISTING_ID_HEX
from tradelens.functions.text import col_of


def hash_id(*parts, length: int = LISTING_ID_HEX) -> Column:
    """First ``length`` lower-case hex digits of the MD5 of the UTF-8 parts joined with "|".

    A NULL part is hashed as the text "None"; other parts are used exactly as stored.
    """
    pieces = [F.coalesce(col_of(p).cast("string"), F.lit("None")) for p in parts]
    return F.substring(F.md5(F.concat_ws("|", *pieces)), 1, length)
