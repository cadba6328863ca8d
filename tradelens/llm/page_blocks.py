"""Text blocks of an HTML page, with where each one stands.

A small tolerant reader: it keeps a stack of open elements, so unclosed and stray tags do no harm.
"""

import html
import re
from typing import NamedTuple

import xxhash

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|iframe|svg|select)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)
#: Elements that never hold main text.
ASIDE = frozenset("head nav header footer aside form button dialog menu object audio video canvas".split())
#: Classes, ids and roles that mark the same, alone or joined with each other and with ``PLACE_WORDS``.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
PLACE_WORDS = frozenset(
    "site page main global top bottom left right primary secondary post posts entry article articles area section wrapper "
    "wrap container inner outer box block bar list links link buttons icons form text content slot unit".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt caption".split())
MAIN = frozenset(["article", "main"])
MAIN_WORDS = frozenset("articlebody main article-body article-content entry-content post-body post-content".split())
#: An open element of these closes when one of the same starts.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Block(NamedTuple):
    """Text of one block: a hash of where it stands, whether in the main part and in a heading, and the text.

    ``marked`` text is that of an article inside an element named like a sidebar or the comments.
    """

    path: str
    main: bool
    text: str
    heading: bool = False
    marked: bool = False


class Element(NamedTuple):
    """An open element: ``aside`` if it never holds main text, ``marked`` if only its class, id or role says so.

    ``spared`` is an article within a marked element.
    """

    name: str
    path: str
    aside: bool = False
    marked: bool = False
    spared: bool = False
    main: bool = False
    heading: bool = False


def marks_aside(label: str) -> bool:
    """Whether a whole class, id or role names a menu, advert or the like: ``site-header``, but not ``no-header``."""
    words = {word for word in re.split(r"[-_\d]+", label) if word}
    return bool(words & ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


def _open(parent: Element, name: str, attributes: str) -> Element:
    found = ATTRIBUTE.findall(attributes) if attributes.strip() else []
    labels = {(kind.lower(), label) for kind, *values in found for label in "".join(values).lower().split()}
    names = {label for _, label in labels}
    path = parent.path
    if name not in INLINE:  # ids and numbers differ from page to page of one template
        steps = sorted(label for kind, label in labels if kind != "id" and not re.search(r"\d", label))
        path = xxhash.xxh64_hexdigest("/".join([path, name, *steps]).encode("utf-8", "surrogatepass"))
    main = name in MAIN or bool(names & MAIN_WORDS)
    marked = name not in ("html", "body") and any(map(marks_aside, names))
    spared = not marked and (parent.spared or main and parent.marked and not parent.main)
    heading = parent.heading or name in HEADINGS
    return Element(name, path, parent.aside or name in ASIDE, parent.marked or marked, spared, parent.main or main, heading)


def hidden(element: Element) -> bool:
    """Whether text in the element is left out."""
    return element.aside or element.marked and not element.spared


def page_blocks(page: str) -> list[Block]:
    """Blocks outside menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts.

    White space within a block, and a line break, is one space; character references are decoded.
    """
    stack, blocks, pieces, at = [Element("", "")], [], [], 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(stack[-1].path, stack[-1].main, text, stack[-1].heading, stack[-1].marked))
        pieces.clear()

    for tag in MARKUP.finditer(page):
        if not hidden(stack[-1]):
            pieces.append(page[at : tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        if name not in INLINE:
            finish()
        if tag["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                if hidden(stack[depth]) != hidden(stack[depth - 1]) or stack[depth].path != stack[depth - 1].path:
                    finish()
                del stack[depth:]
        elif name not in VOID:
            if stack[-1].name in SIBLINGS.get(name, ()):
                stack.pop()
            element = _open(stack[-1], name, tag["attributes"])
            if not tag["attributes"].endswith("/") or name in INLINE:
                stack.append(element)
    if not hidden(stack[-1]):
        pieces.append(page[at:])
    finish()
    return blocks
