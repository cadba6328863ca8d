"""Product cards of a search-result page, found with simple CSS selectors.

A per-page helper used inside Spark tasks: it parses one page with the standard library's
HTML parser and returns the raw text of each card's fields. It understands the selector
forms the card and field lists use: ``tag``, ``.class``, ``tag.class``, ``[attr]``,
``tag[attr]``, ``[attr*='text']`` and comma-separated alternatives.
"""

import re
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
WHITESPACE = re.compile(r"[\s\x1c-\x1f]+")
SIMPLE = re.compile(r"^(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)?(?P<cls>(\.[\w-]+)*)"
                    r"(\[(?P<attr>[\w-]+)(\*=['\"](?P<val>[^'\"]*)['\"])?\])?$")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return WHITESPACE.sub(" ", "".join(parts)).strip()

    def descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def parse_marked_section(self, i, report=1):
        """Skips ``<![...]>`` like a comment, as browsers do, whatever it holds."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def compile_selector(selector: str):
    """A predicate over elements for a comma list of simple selectors."""
    tests = []
    for part in selector.split(","):
        m = SIMPLE.match(part.strip())
        if not m:
            raise ValueError(f"unsupported selector: {part!r}")
        tag = (m.group("tag") or "").lower() or None
        classes = [c for c in m.group("cls").split(".") if c]
        attr, val = m.group("attr"), m.group("val")
        tests.append((tag, classes, attr, val))

    def matches(el: Element) -> bool:
        for tag, classes, attr, val in tests:
            if tag and el.tag != tag:
                continue
            if classes and not set(classes) <= set(el.attrs.get("class", "").split()):
                continue
            if attr is not None:
                if attr not in el.attrs:
                    continue
                if val is not None and val not in el.attrs[attr]:
                    continue
            return True
        return False

    return matches


def find_cards(root: Element, card_selectors) -> tuple[str | None, list[Element]]:
    """The first card selector that matches anything, and all elements it matches (nested ones count)."""
    elements = list(root.descendants())
    for selector in card_selectors:
        test = compile_selector(selector)
        cards = [el for el in elements if test(el)]
        if cards:
            return selector, cards
    return None, []


def extract_cards(html: str, card_selectors, field_selectors: dict):
    """Cards of one page: a list of (card_pos, fields, href) with 1-based positions.

    The first card selector that matches anything supplies all cards (nested matches
    count). Each field is the text of the card's first descendant matching its selector, ""
    when absent. The link is the title element when it is an ``a``, else the card's first
    ``a[href]``; href is None when there is no link or it has no href.
    """
    return card_fields(find_cards(parse(html), card_selectors)[1], field_selectors)


def card_fields(cards: list[Element], field_selectors: dict):
    """Position, fields and link of each card, as ``extract_cards`` describes them."""
    tests = {name: compile_selector(sel) for name, sel in field_selectors.items()}
    any_link = compile_selector("a[href]")
    out = []
    for pos, card in enumerate(cards, start=1):
        found = {}
        for el in card.descendants():
            for name, test in tests.items():
                if name not in found and test(el):
                    found[name] = el
            if len(found) == len(tests):
                break
        fields = {name: (found[name].text() if name in found else "") for name in tests}
        title_el = found.get("title")
        link = title_el if title_el is not None and title_el.tag == "a" else \
            next((el for el in card.descendants() if any_link(el)), None)
        href = link.attrs.get("href") if link is not None else None
        out.append((pos, fields, href))
    return out


def selector_fit(html: str, card_selectors, field_selectors: dict) -> tuple[str | None, list[int]]:
    """The selector that supplies the page's cards, and counts that tell how well the selectors fit.

    The counts are cards, missed cards, cards without each field of ``field_selectors``, and cards without
    a link. A missed card matches another card selector, but neither holds a card nor lies in one.
    """
    root = parse(html)
    selector, cards = find_cards(root, card_selectors)
    chosen, around = set(map(id, cards)), set()
    for card in cards:
        while card is not None and id(card.parent) not in around:
            around.add(id(card.parent))
            card = card.parent

    def inside(el: Element) -> bool:
        while el is not None and id(el) not in chosen:
            el = el.parent
        return el is not None

    any_card = compile_selector(",".join(card_selectors))
    missed = sum(any_card(el) and id(el) not in around and not inside(el) for el in root.descendants())
    found = card_fields(cards, field_selectors)
    gaps = [sum(not fields[name] for _, fields, _ in found) for name in field_selectors]
    return selector, [len(cards), missed, *gaps, sum(not href for *_, href in found)]
