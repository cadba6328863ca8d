"""Shared helpers: words and bytes of whole texts in Arrow batches, and staged tables.

Operators that run Python read texts as UTF-8 bytes, block by block, so a task never holds more
than one Arrow batch plus the numbers of one block (or of one very long text).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import fresh_dir

BLOCK_BYTES = 8 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

#: Byte table: A-Z lower-cased; digits, letters and all bytes of non-ASCII characters kept; the rest space.
WORD_BYTES = bytes(
    code if code >= 0x80 or chr(code).isalnum() else 0x20 for code in bytes(range(256)).lower()
)


def ascii_lower(column: Column) -> Column:
    """``column`` with A-Z lower-cased and every other character as it is."""
    return F.translate(column, UPPER, LOWER)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def utf8_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive texts; a null text has no bytes."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64, len(column) + 1, 8 * column.offset)
    octets = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        limit = offsets[first] + block_bytes
        end = max(first + 1, int(np.searchsorted(offsets, limit, "right")) - 1)
        yield first, end, octets[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def text_bytes(octets: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
    """Each text of a block as bytes."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield octets[start:end].tobytes()


def smaller_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for results that take more room than their texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def staged(table: DataFrame, purpose: str, group_rows: int | None = None) -> DataFrame:
    """``table`` written once below the shared folder and read back, so later steps reuse it.

    The copy outlives lost executors. It stays after the run, since the returned rows are read lazily.
    Tasks hold a Parquet row group at a time; ``group_rows`` limits its rows, for tables whose rows take megabytes.
    """
    path = fresh_dir(table.sparkSession, purpose)
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
