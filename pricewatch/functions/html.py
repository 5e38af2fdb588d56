"""Selecting elements in stored HTML pages, as a browser reads them.

Spark has no HTML or CSS functions, and the stored pages are not XML, so this
is the one place where rows go through Python: a vectorized ``pandas_udf``
runs the standard library's event parser over a batch of pages. Markup inside
comments and scripts is not an element, entities are decoded, unclosed and
void elements are tolerated, and the first matching element wins. ``/>`` closes
drawings' elements only, templates have no content, an end tag does not
reach across a block that opened after its element, and an element whose end
tag is optional, such as a cell, a list item or a paragraph, ends where the
next one begins.

A layout names two selections, the product title and the price text, each
with its own way of collecting text:

* ``"strip_pieces"``: strip every text piece and join the pieces with nothing
  (``Monitor <b>27</b> 4K`` gives ``Monitor274K``); text inside script, style
  and template elements is not collected.
* ``"text_content"``: join all text as it stands, script text included, then
  trim white space (no-break space included) at both ends only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose text is code rather than visible content.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template"])

# Elements whose parts may close themselves with "/>".
DRAWING_ELEMENTS = frozenset(["svg", "math"])
# The HTML standard's "special" elements: an end tag of any other element stops at them.
SPECIAL_ELEMENTS = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption center col colgroup "
    "dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head "
    "header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav noembed noframes "
    "noscript object ol p param plaintext pre script search section select source style summary table tbody td "
    "template textarea tfoot th thead title tr track ul wbr xmp".split()
)
# The standard's scopes: end tags of special elements stop at these, those of table parts at fewer.
SCOPE_ELEMENTS = frozenset("applet caption html table td th marquee object template".split())
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
TABLE_SCOPE_ELEMENTS = frozenset("html table template".split())

# Start tags that end open elements by themselves. For each: the elements it ends, together
# with all inside them, and those that it does not reach across. From the HTML standard.
_LIST_BARRIER = SPECIAL_ELEMENTS - {"address", "div", "p"}
_ROW_PARTS = frozenset("caption colgroup td th tr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), _LIST_BARRIER - {"li"}),
    "dd": (frozenset(["dd", "dt"]), _LIST_BARRIER - {"dd", "dt"}),
    "dt": (frozenset(["dd", "dt"]), _LIST_BARRIER - {"dd", "dt"}),
    "td": (frozenset(["td", "th", "caption"]), TABLE_SCOPE_ELEMENTS | {"tr"}),
    "th": (frozenset(["td", "th", "caption"]), TABLE_SCOPE_ELEMENTS | {"tr"}),
    "tr": (_ROW_PARTS, TABLE_SCOPE_ELEMENTS | {"tbody", "tfoot", "thead"}),
    "tbody": (_ROW_PARTS | {"tbody", "tfoot", "thead"}, TABLE_SCOPE_ELEMENTS),
    "tfoot": (_ROW_PARTS | {"tbody", "tfoot", "thead"}, TABLE_SCOPE_ELEMENTS),
    "thead": (_ROW_PARTS | {"tbody", "tfoot", "thead"}, TABLE_SCOPE_ELEMENTS),
    "option": (frozenset(["option"]), SPECIAL_ELEMENTS | {"optgroup"}),
    "optgroup": (frozenset(["option", "optgroup"]), SPECIAL_ELEMENTS),
    "button": (frozenset(["button"]), SCOPE_ELEMENTS),
    "a": (frozenset(["a"]), SCOPE_ELEMENTS),
}
# Blocks that end an open paragraph. A table does so only in a page with a document type.
PARAGRAPH_ENDERS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre search section summary ul xmp".split()
)
PARAGRAPH_BARRIER = SCOPE_ELEMENTS | {"button"}

# White space trimmed by a browser's String.prototype.trim: Unicode white space,
# line terminators and the byte-order mark.
_TRIM_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


@dataclass(frozen=True)
class Select:
    """One element selection; every given condition must hold.

    ``tag``: element name (any when None). ``id``: exact id attribute.
    ``class_token``: one of the class attribute's tokens, or several separated
    by spaces, which must all be there in any order. ``class_exact``: the
    whole class attribute, tokens in this order. ``no_class``: the element has
    no class attribute. ``within``: the element lies inside the first match of
    this other selection.
    """

    tag: str | None = None
    id: str | None = None
    class_token: str | None = None
    class_exact: str | None = None
    no_class: bool = False
    within: "Select | None" = None

    def matches(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.id is not None and attrs.get("id") != self.id:
            return False
        cls = attrs.get("class")
        if self.no_class and "class" in attrs:
            return False
        tokens = (cls or "").split()
        if self.class_token is not None and not set(self.class_token.split()) <= set(tokens):
            return False
        if self.class_exact is not None and " ".join(tokens) != self.class_exact:
            return False
        return True


@dataclass(frozen=True)
class Layout:
    """How one shop's pages show the product title and the price text."""

    name: str
    title: Select | None
    price: Select | None
    text_mode: str = "strip_pieces"
    price_rule: str = "whole"
    # A layout may instead be code: page HTML -> (title, price text).
    code: Callable[[str], tuple[str | None, str | None]] | None = None


# The two built-in layouts. The element names, ids and classes are the shops'
# page markup and must match it exactly.
CLASS_LAYOUT = Layout(
    name="class_layout",
    title=Select(tag="div", class_token="sticky__page_title"),
    price=Select(tag="span", no_class=True, within=Select(tag="div", class_exact="ps-dell-price ps-simplified")),
    text_mode="strip_pieces",
    price_rule="currency",
)
ID_LAYOUT = Layout(
    name="id_layout",
    title=Select(id="productTitle"),
    price=Select(class_token="a-price-whole"),
    text_mode="text_content",
    price_rule="whole",
)
BUILTIN_LAYOUTS = {CLASS_LAYOUT.name: CLASS_LAYOUT, ID_LAYOUT.name: ID_LAYOUT}


@dataclass
class _Target:
    select: Select
    parent: int | None
    state: str = "waiting"  # waiting -> active -> done
    pieces: list[tuple[bool, list[str]]] = field(default_factory=list)  # (visible, parts of one text node)
    found: bool = False


class _Done(Exception):
    pass


def first_attributes(attrs: list[tuple[str, str | None]]) -> dict[str, str | None]:
    """Attributes by name; of repeated ones the first counts."""
    return dict(reversed(attrs))


class _Walker(HTMLParser):
    whole_page = False  # whether to read on when all selections are done

    def __init__(self, selects: list[Select]):
        super().__init__(convert_charrefs=True)
        self.targets: list[_Target] = []
        self.wanted: list[int] = [self._add(s) for s in selects]
        self.stack: list[tuple[str, list[int]]] = []
        self.non_text_depth = 0
        self.template_depth = 0
        self.in_text = False  # whether the next data goes on with the last text node
        self.has_doctype = False

    def _add(self, select: Select) -> int:
        parent = self._add(select.within) if select.within is not None else None
        self.targets.append(_Target(select=select, parent=parent))
        return len(self.targets) - 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in VOID_ELEMENTS:
            return
        if any(name in DRAWING_ELEMENTS for name, _ in self.stack):
            self.handle_endtag(tag)
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_decl(self, decl):
        self.has_doctype |= decl.lower().startswith("doctype")

    def handle_comment(self, data):
        self.in_text = False

    def _end_implied(self, ended, barrier):
        """Close the outermost open element of ``ended`` that no element of ``barrier`` shields."""
        outermost = None
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] in ended:
                outermost = depth
            elif self.stack[depth][0] in barrier:
                break
        if outermost is not None:
            self._close(outermost)

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag in IMPLIED_ENDS:
            self._end_implied(*IMPLIED_ENDS[tag])
        if tag in PARAGRAPH_ENDERS or tag == "table" and self.has_doctype:
            self._end_implied({"p"}, PARAGRAPH_BARRIER)
        if tag in _HEADINGS and self.stack and self.stack[-1][0] in _HEADINGS:
            self._close(len(self.stack) - 1)
        attr_map = first_attributes(attrs)
        opened = []
        for i, t in enumerate(self.targets):
            if t.state != "waiting" or self.template_depth:
                continue
            if t.parent is not None and self.targets[t.parent].state != "active":
                continue
            if t.select.matches(tag, attr_map):
                t.state, t.found = "active", True
                opened.append(i)
        if tag in VOID_ELEMENTS:
            for i in opened:
                self.targets[i].state = "done"
            self._settle()
            return
        self.stack.append((tag, opened))
        if tag in NON_TEXT_ELEMENTS:
            self.non_text_depth += 1
        if tag == "template":
            self.template_depth += 1

    def handle_endtag(self, tag):
        if tag in TABLE_PARTS:
            barrier = TABLE_SCOPE_ELEMENTS
        else:
            barrier = SCOPE_ELEMENTS if tag in SPECIAL_ELEMENTS else SPECIAL_ELEMENTS
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self.in_text = False
                self._close(depth)
                return
            if self.stack[depth][0] in barrier:
                return
        # An end tag without an open element of that name in reach is ignored.

    def _close(self, depth):
        """Close the open element at ``depth`` and all inside it."""
        while len(self.stack) > depth:
            name, opened = self.stack.pop()
            if name in NON_TEXT_ELEMENTS:
                self.non_text_depth -= 1
            if name == "template":
                self.template_depth -= 1
            for i in opened:
                self.targets[i].state = "done"
        self._settle()

    def _settle(self):
        # A child selection whose parent element has closed can no longer match.
        for t in self.targets:
            if t.state == "waiting" and t.parent is not None and self.targets[t.parent].state == "done":
                t.state = "done"
        if not self.whole_page and all(self.targets[i].state == "done" for i in self.wanted):
            raise _Done

    def handle_data(self, data):
        if self.template_depth:
            return
        for t in self.targets:
            if t.state == "active":
                # The parser may report one text node in parts.
                if self.in_text:
                    t.pieces[-1][1].append(data)
                else:
                    t.pieces.append((self.non_text_depth == 0, [data]))
        self.in_text = True

    def result(self, index: int, text_mode: str) -> str | None:
        t = self.targets[self.wanted[index]]
        if not t.found:
            return None
        if text_mode == "strip_pieces":
            return "".join("".join(parts).strip() for visible, parts in t.pieces if visible)
        return "".join("".join(parts) for _, parts in t.pieces).strip(_TRIM_CHARS)


class _Surveyor(_Walker):
    """Notes which text nodes the first element of every class token and id holds."""

    whole_page = True

    def __init__(self, selects: list[Select]):
        super().__init__(selects)
        self.nodes: list[tuple[bool, list[str]]] = []  # (visible, parts of one text node)
        self.spans: dict[tuple[str, str], list[int]] = {}  # (kind, selector): first node and end
        self.begun: list[list[list[int]]] = []  # spans that begin at each open element

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        begun = []
        if self.template_depth == (tag == "template"):  # what a template holds is not part of the page
            names = first_attributes(attrs)
            selectors = [("class", token) for token in (names.get("class") or "").split()]
            for selector in [*selectors, ("id", names.get("id"))]:
                if selector[1] and selector not in self.spans:
                    self.spans[selector] = [len(self.nodes)] * 2
                    begun.append(self.spans[selector])
        if tag not in VOID_ELEMENTS:
            self.begun.append(begun)

    def _close(self, depth):
        for span in (span for begun in self.begun[depth:] for span in begun):
            span[1] = len(self.nodes)
        del self.begun[depth:]
        super()._close(depth)

    def handle_data(self, data):
        if not self.template_depth:
            if self.in_text:
                self.nodes[-1][1].append(data)
            else:
                self.nodes.append((self.non_text_depth == 0, [data]))
        super().handle_data(data)


def survey_page(html: str, layout: Layout) -> tuple[str | None, str | None, str, list[tuple[str, str, int, int]]]:
    """Title and price text under ``layout``, the page's text, and what part of it every class token and id holds.

    The parts are ``(kind, selector, start, size)`` with kind ``class`` or
    ``id``, for the first element that carries the selector. Text is collected
    as the layout does, but without that of scripts and styles.
    """
    walker = _Surveyor([] if layout.code else [layout.title, layout.price])
    walker.feed(html)
    walker.close()
    if walker.stack:
        walker._close(0)
    title, price = layout.code(html) if layout.code else (walker.result(k, layout.text_mode) for k in (0, 1))
    stripped = layout.text_mode == "strip_pieces"
    texts = ["".join(parts) if visible else "" for visible, parts in walker.nodes]
    texts = [text.strip() for text in texts] if stripped else texts
    text, ends = "".join(texts), [0, *accumulate(map(len, texts))]
    found = []
    for (kind, selector), (first, end) in walker.spans.items():
        start, stop = ends[first], ends[end]
        if not stripped:
            part = text[start:stop].lstrip(_TRIM_CHARS)
            start, stop = stop - len(part), stop - len(part) + len(part.rstrip(_TRIM_CHARS))
        found.append((kind, selector, start, stop - start))
    return title, price, text, found


def page_surveyor(layouts: dict[str, Layout]) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """A batch function ``(layout names, pages) -> survey_page of each`` for use as a ``pandas_udf``."""

    def survey(names: pd.Series, pages: pd.Series) -> pd.DataFrame:
        rows = []
        for name, page in zip(names, pages, strict=True):
            title, price, text, found = survey_page(page, layouts[name])
            rows.append((title, price, text, *([part[k] for part in found] for k in range(4))))
        return pd.DataFrame(rows, columns=["title", "price_text", "text", "kind", "selector", "start", "size"])

    return survey


def select_texts(html: str | None, layouts: list[Layout]) -> list[tuple[str | None, str | None]]:
    """``(title, price_text)`` of one page under each layout, in one parse; None where absent."""
    if html is None:
        return [(None, None)] * len(layouts)
    selecting = [layout for layout in layouts if layout.code is None]
    walker = _Walker([select for layout in selecting for select in (layout.title, layout.price)])
    try:
        if selecting:
            walker.feed(html)
            walker.close()
    except _Done:
        pass
    found = iter(range(0, 2 * len(selecting), 2))
    texts = []
    for layout in layouts:
        if layout.code is not None:
            texts.append(layout.code(html))
        else:
            at = next(found)
            texts.append((walker.result(at, layout.text_mode), walker.result(at + 1, layout.text_mode)))
    return texts


def select_text(html: str | None, layout: Layout) -> tuple[str | None, str | None]:
    """``(title, price_text)`` of one page under ``layout``; None where absent."""
    return select_texts(html, [layout])[0]


def layout_extractor(layouts: dict[str, Layout]) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """A batch function ``(layout names, pages) -> (product_name, price_text)``
    for use as a ``pandas_udf``; an unknown layout name gives NULLs."""

    def extract(names: pd.Series, pages: pd.Series) -> pd.DataFrame:
        titles, prices = [], []
        for name, page in zip(names, pages):
            layout = layouts.get(name)
            if layout is None or page is None:
                titles.append(None)
                prices.append(None)
                continue
            title, price = select_text(page, layout)
            titles.append(title)
            prices.append(price)
        return pd.DataFrame({"product_name": titles, "price_text": prices})

    return extract


def layouts_reader(layouts: list[Layout]) -> Callable[[pd.Series], pd.DataFrame]:
    """A batch function ``pages -> (title, price text) of each layout, side by
    side`` for use as a ``pandas_udf``; every page is parsed once."""

    def read(pages: pd.Series) -> pd.DataFrame:
        rows = [[text for pair in select_texts(page, layouts) for text in pair] for page in pages]
        return pd.DataFrame(rows, columns=[f"{what}{k}" for k in range(len(layouts)) for what in ("title", "price")])

    return read
