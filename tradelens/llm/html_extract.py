"""Main text of web pages, with a wrapper inferred for each host.

Pages of one host come from the same template. Their block streams are aligned one after another into
a union-free regular expression: a sequence of blocks, each fixed text or a text slot, where blocks that
some pages lack become optional and runs of alike blocks become repeated groups. Text is fixed if every page
with its place has it there and several different pages do; copies of a page count once. Fixed text is the
template's own (a slogan, a notice) and no main text, inside an article too; the other texts are the slots. A fixed
heading right above a slot names that slot's text and stays with it. Tags only tell which slots are the article's.
"""

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.page_blocks import Block, page_blocks
from tradelens.llm.texts import staged
from tradelens.llm.url_filters import url_host

#: Different pages that must agree before a text counts as fixed.
AGREEING_PAGES = 3
WRAPPER = "host string, parts array<struct<path: string, texts: array<long>, pages: array<long>, optional: boolean, repeated: boolean>>"
WRAPPER_SCHEMA = pa.schema([
    ("host", pa.string()),
    ("parts", pa.list_(pa.struct([
        ("path", pa.string()), ("texts", pa.list_(pa.int64())), ("pages", pa.list_(pa.int64())),
        ("optional", pa.bool_()), ("repeated", pa.bool_()),
    ]))),
])


class Part(NamedTuple):
    """One place of a wrapper: ``texts`` are keys of the texts that all its pages have there, none for a slot.

    ``pages`` are hashes of different pages with this place: all of them, or at least ``AGREEING_PAGES``.
    """

    path: str
    texts: set[int]
    pages: set[int]
    optional: bool = False
    repeated: bool = False


def text_hash(text: str) -> int:
    """Signed 64-bit hash of a block's text."""
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "surrogatepass")), "big", signed=True)


def block_key(block: Block) -> int:
    """Hash of a block's text and where it stands."""
    return text_hash(f"{block.path}\n{block.text}")


def page_wrapper(blocks: list[Block]) -> list[Part]:
    """The wrapper of one page: runs of blocks on one path, or of alternating paths, become repeated places."""
    parts: list[Part] = []
    page = text_hash("\n".join(block.text for block in blocks))
    for block in blocks:
        for period in (1, 2, 3):
            if len(parts) >= period and parts[-period].path == block.path:
                spot = len(parts) - period
                parts[spot:] = [part._replace(repeated=True) for part in parts[spot:]]
                parts[spot].texts.add(block_key(block))
                parts.append(parts.pop(spot))
                break
        else:
            parts.append(Part(block.path, {block_key(block)}, {page}))
    return parts


def different(one: set[int], other: set[int]) -> set[int]:
    """Pages of both sets, as many as it takes to tell whether enough agree."""
    return one if len(one) >= AGREEING_PAGES else one | other


def align(one: list[Part], other: list[Part]) -> list[Part]:
    """The wrapper that fits all pages of both: differing texts become slots, unmatched parts optional."""
    if [part.path for part in one] == [part.path for part in other]:
        steps = [("equal", 0, len(one), 0, len(other))]
    else:
        steps = SequenceMatcher(None, [p.path for p in one], [p.path for p in other], autojunk=False).get_opcodes()
    merged = []
    for step, a, b, c, d in steps:
        if step == "equal":
            merged += [
                Part(x.path, x.texts & y.texts, different(x.pages, y.pages), x.optional or y.optional, x.repeated or y.repeated)
                for x, y in zip(one[a:b], other[c:d])
            ]
        else:
            merged += [part._replace(optional=True) for part in [*one[a:b], *other[c:d]]]
    return merged


def fixed_texts(parts: list[Part]) -> list[int]:
    """Keys of the wrapper's fixed texts; a text that pages have at several places of one path counts over all of them."""
    found: dict[int, set[int]] = {}
    for part in parts:
        for text in part.texts:
            found[text] = different(found.get(text, set()), part.pages)
    return [text for text, pages in found.items() if len(pages) >= AGREEING_PAGES]


def _rows(wrappers: dict[str, list[Part]]) -> pa.Table:
    rows = [
        {"host": host, "parts": [part._asdict() | {"texts": [*part.texts], "pages": [*part.pages]} for part in parts]}
        for host, parts in wrappers.items()
        if parts
    ]
    return pa.Table.from_pylist(rows, WRAPPER_SCHEMA)


def _merge(wrappers: Iterable[tuple[str, list[Part]]]) -> dict[str, list[Part]]:
    found: dict[str, list[Part]] = {}
    for host, parts in wrappers:
        found[host] = align(found[host], parts) if host in found else parts
    return found


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, fixed)``: keys of the fixed texts in the wrapper of each host of ``pages(host, html)``, over all its pages.

    Every task first aligns the pages that it reads, so a host brings one small row per batch to the merge.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, texts = (column.to_pylist() for column in batch.columns)
            yield from _rows(_merge((host, page_wrapper(page_blocks(text))) for host, text in zip(hosts, texts) if text)).to_batches()

    def whole(key: tuple, group: pa.Table) -> pa.Table:
        read = (
            (row["host"], [Part(**part | {"texts": set(part["texts"]), "pages": set(part["pages"])}) for part in row["parts"]])
            for row in group.to_pylist()
        )
        rows = [{"host": host, "fixed": fixed_texts(parts)} for host, parts in _merge(read).items()]
        return pa.Table.from_pylist(rows, pa.schema([("host", pa.string()), ("fixed", pa.list_(pa.int64()))]))

    parts = pages.select("host", "html").mapInArrow(partial, WRAPPER)
    return parts.groupBy("host").applyInArrow(whole, "host string, fixed array<long>")


def main_text(page: str | None, fixed: set[int]) -> str:
    """The page's text slots with the headings above them, one per line: the article's, if it has any, else all.

    An article inside an element named like a sidebar or the comments counts only if there is no other text.
    """
    slots, slot_below = [], None
    for block in reversed(page_blocks(page or "")):
        names_slot = block.heading and slot_below is not None and slot_below.main == block.main
        is_slot = not fixed or block_key(block) not in fixed or names_slot
        if is_slot:
            slots.append(block)
        slot_below = block if is_slot else None
    slots.reverse()
    plain = [block for block in slots if not block.marked] or slots
    return "\n".join(block.text for block in [block for block in plain if block.main] or plain)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``, from the whole HTML.

    Blocks stand in page order, one per line; ``n_chars`` counts code points. Null or empty HTML gives an empty
    text. Pages without a usable URL share one wrapper. Repeated rows each get a row; other columns are ignored.
    """
    table = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    ).withColumn("host", url_host(F.col("url")))
    # Written first, so that Spark knows its size and leaves the pages where they are if it is small.
    fixed = staged(infer_wrappers(table).where(F.size("fixed") > 0), "page-templates")
    kind = table.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page, set(known or ()))
                for page, known in zip(batch.column("html").to_pylist(), batch.column("fixed").to_pylist())
            ]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    joined = table.join(fixed, "host", "left").select("page_id", "url", "html", "fixed")
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
