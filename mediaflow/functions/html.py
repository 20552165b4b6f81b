"""Declarative field extraction from captured HTML, as Arrow UDFs.

Spark has no HTML parser (``xpath`` needs well-formed XML, which real pages are not), so this is
the one place where Python runs per row. Each page is parsed once with the standard library's
``html.parser``. Selectors look only at an element and its ancestors, so all of them are matched
as its start tag is read, and parsing stops once every rule has its answer. Rules are data:

    Field("h1.headline")                              text of the first match
    Field(("div.a", "div.b"))                         first selector that matches anything
    Field("time", attr="datetime")                    an attribute of the first match
    Field("div.part", which="all", sep="\\n", trailing=True)   every match, joined
    Field("a.author", own=True, strip=True)           the element's own text nodes only
    Field(SCOPE, attr="data-id")                      an attribute of a repeated record itself

Supported selectors: tag, ``.class`` (repeatable), ``#id``, ``[attr]``, ``[attr=value]``,
descendant (space) and child (``>``) combinators. Text is the concatenation of descendant text
nodes with entities decoded; script and style contents are never part of the text.

Plan notes: the UDFs are marked non-deterministic, so a filter on an extracted field does not
make Catalyst evaluate the parse twice; cheap filters (source, kind, status) are written before
them and reach the Parquet scan. A batch is read in pieces of ``PIECE`` bytes of pages, so a worker
holds Python objects for one piece at a time, however many rows Spark puts into a batch.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PIECE = 1 << 20  # bytes of pages turned into Python objects at once

# Elements that never have content or an end tag.
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
# Elements whose text is code or styling, not page text.
_NOT_TEXT = {"script", "style", "template"}
# Start tags that implicitly close an open <p>, as browsers and lxml do.
_CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
# Elements that bound the search for an open <p> to close.
_P_SCOPE = {"button", "table", "td", "th", "caption", "html", "object", "template"}


class _El:
    __slots__ = ("tag", "attrs", "parent", "children", "classes", "place", "end", "awaited")

    def __init__(self, tag: str, attrs: dict, parent: "_El | None", place: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list = []
        self.classes = set(attrs.get("class", "").split())
        self.place = place  # number in document order
        self.end = sys.maxsize  # descendants have places below it
        self.awaited = 0  # answers that are known once the element is closed

    def text(self) -> str:
        """Descendant text in document order, leaving out scripts, styles and templates."""
        parts: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    parts.append(child)
                elif child.tag not in _NOT_TEXT:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return "".join(parts)

    def own_texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]


class _Answered(Exception):
    """Every rule has its answer; the rest of the page need not be parsed."""


class _TreeBuilder(HTMLParser):
    """Builds the tree of a page and notes in ``found`` the elements that each selector matches."""

    def __init__(self, rules: "PageRules"):
        super().__init__(convert_charrefs=True)
        self.root = _El("#document", {}, None, 0)
        self.stack = [self.root]
        self.opened: list[_El] = []
        self.rules = rules
        self.found: dict[str, list[_El]] = {text: [] for text in rules.selectors}
        self.open_answers = sum(rules.awaited.values())

    def _open(self, tag, attrs, push):
        if tag in _CLOSES_P:
            self._close_p()
        elif tag == "li":
            self._close_nearest("li", {"ul", "ol"})
        attr_map: dict[str, str] = {}
        for key, value in attrs:
            attr_map.setdefault(key, value if value is not None else "")
        el = _El(tag, attr_map, self.stack[-1], len(self.opened) + 1)
        self.opened.append(el)
        self.stack[-1].children.append(el)
        for selector in self.rules.candidates(el):
            if selector.matches(el):
                matches = self.found[selector.text]
                matches.append(el)
                el.awaited += len(matches) <= self.rules.awaited.get(selector.text, 0)
        self.stack.append(el)
        if not push or tag in _VOID:
            self._close(len(self.stack) - 1)

    def _close(self, depth):
        """Close the open elements from ``depth`` on."""
        answers = 0
        for el in self.stack[depth:]:
            el.end = len(self.opened) + 1
            answers += el.awaited
        del self.stack[depth:]
        if answers:
            self.open_answers -= answers
            if not self.open_answers:
                raise _Answered

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, push=True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, push=False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close(i)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def _close_p(self):
        self._close_nearest("p", _P_SCOPE)

    def _close_nearest(self, tag, boundary):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                self._close(i)
                return
            if t in boundary:
                return


# Markup declarations ("<!...") other than comments, CDATA and doctypes; the standard parser
# rejects some of them, so a page that fails is parsed again with them escaped as text.
_ODD_DECLARATION = re.compile(r"<!(?!--|\[CDATA\[|doctype)", re.IGNORECASE)


def parse_html(html: str, rules: "PageRules") -> _TreeBuilder:
    """Parse a page as far as its rules need; unclosed and stray tags are tolerated, and a page
    the parser rejects never fails the job: it is parsed again with odd declarations escaped, and
    at worst the tree built so far is used."""
    for escape in (False, True):
        builder = _TreeBuilder(rules)
        try:
            builder.feed(_ODD_DECLARATION.sub("&lt;!", html) if escape else html)
            builder.close()
            return builder
        except _Answered:
            return builder
        except Exception:
            continue
    return builder


# --- Selectors ------------------------------------------------------------------------------

_SIMPLE = re.compile(
    r"(?P<id>#[\w-]+)|(?P<cls>\.[\w-]+)"
    r"|\[(?P<attr>[\w-]+)(?:=(?P<val>\"[^\"]*\"|'[^']*'|[^\]]*))?\]"
)
_TAG = re.compile(r"^(?P<tag>[a-zA-Z][\w-]*|\*)?")


@dataclass(frozen=True)
class _Compound:
    tag: str | None
    ident: str | None
    classes: tuple
    attrs: tuple  # (name, value or None)

    def matches(self, el: _El) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.ident is not None and el.attrs.get("id") != self.ident:
            return False
        for cls in self.classes:
            if cls not in el.classes:
                return False
        for name, value in self.attrs:
            if name not in el.attrs:
                return False
            if value is not None and el.attrs[name] != value:
                return False
        return True


def _parse_compound(text: str) -> _Compound:
    m = _TAG.match(text)
    tag = m.group("tag") if m and m.group("tag") not in (None, "*") else None
    pos = m.end() if m else 0
    ident, classes, attrs = None, [], []
    for part in _SIMPLE.finditer(text, pos):
        if part.group("id"):
            ident = part.group("id")[1:]
        elif part.group("cls"):
            classes.append(part.group("cls")[1:])
        else:
            value = part.group("val")
            if value is not None and value[:1] in "\"'":
                value = value[1:-1]
            attrs.append((part.group("attr"), value))
    return _Compound(tag.lower() if tag else None, ident, tuple(classes), tuple(attrs))


class Selector:
    """A compiled selector: compounds joined by descendant or child combinators."""

    def __init__(self, text: str):
        self.text = text
        tokens = text.replace(">", " > ").split()
        self.parts: list[tuple[str, _Compound]] = []
        comb = " "
        for token in tokens:
            if token == ">":
                comb = ">"
                continue
            self.parts.append((comb, _parse_compound(token)))
            comb = " "

    def _match_at(self, el: _El, i: int) -> bool:
        comb, compound = self.parts[i]
        if not compound.matches(el):
            return False
        if i == 0:
            return True
        parent = el.parent
        if comb == ">":
            return parent is not None and self._match_at(parent, i - 1)
        while parent is not None:
            if self._match_at(parent, i - 1):
                return True
            parent = parent.parent
        return False

    def matches(self, el: _El) -> bool:
        return self._match_at(el, len(self.parts) - 1)

    def index_key(self) -> str:
        """Something every matching element has: an id, a class or a tag (``*`` if none)."""
        last = self.parts[-1][1]
        if last.ident is not None:
            return "#" + last.ident
        return "." + last.classes[0] if last.classes else last.tag or "*"


# --- Field rules ----------------------------------------------------------------------------

# Selector text that means the element a rule is applied to (a repeated record's own element).
SCOPE = ":scope"


@dataclass(frozen=True)
class Field:
    """How to read one value from a page or a repeated element (see the module docstring)."""

    select: str | tuple
    attr: str | None = None
    own: bool = False
    which: str | int = "first"  # "first", "last", "all" or a 0-based index
    strip: bool = False
    sep: str = ""
    trailing: bool = False

    def selectors(self) -> tuple:
        return (self.select,) if isinstance(self.select, str) else tuple(self.select)


def _value(el: _El, rule: Field) -> str | None:
    if rule.attr is not None:
        value = el.attrs.get(rule.attr)
        return value.strip() if (value is not None and rule.strip) else value
    if rule.own:
        parts = el.own_texts()
        if rule.strip:
            parts = [p.strip() for p in parts]
        return rule.sep.join(parts)
    text = el.text()
    return text.strip() if rule.strip else text


@dataclass(frozen=True)
class Records:
    """Repeated elements: one struct of ``fields`` per element matching ``select``."""

    select: str
    fields: dict


def _spec_schema(layouts: dict) -> T.StructType:
    out: dict[str, T.DataType] = {}
    for spec in layouts.values():
        for name, rule in spec.items():
            if isinstance(rule, Records):
                dt = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in rule.fields]))
            else:
                dt = T.StringType()
            if out.setdefault(name, dt) != dt:
                raise ValueError(f"field {name!r} has different shapes in different layouts")
    return T.StructType([T.StructField(n, dt) for n, dt in out.items()])


class PageRules:
    """The rules of one page layout, compiled: selectors under a key that finds their candidates,
    and how many matches of each answer all rules (none if some rule needs the whole page)."""

    def __init__(self, spec: dict):
        self.spec = spec
        self.selectors: dict[str, Selector] = {}
        self.awaited: dict[str, int] = {}
        whole_page = False
        for rule in spec.values():
            repeated = isinstance(rule, Records)
            texts = [rule.select] if repeated else []
            for field in rule.fields.values() if repeated else [rule]:
                texts.extend(t for t in field.selectors() if t != SCOPE)
            self.selectors.update((t, Selector(t)) for t in texts)
            if repeated or rule.which in ("all", "last") or SCOPE in rule.selectors():
                whole_page = True
            else:
                count = 1 if rule.which == "first" else int(rule.which) + 1
                self.awaited[texts[0]] = max(count, self.awaited.get(texts[0], 0))
        if whole_page:
            self.awaited = {}
        self.index: dict[str, list[Selector]] = {}
        for selector in self.selectors.values():
            self.index.setdefault(selector.index_key(), []).append(selector)

    def candidates(self, el: _El) -> list[Selector]:
        """The selectors that may match an element."""
        found = self.index.get("*", []) + self.index.get(el.tag, [])
        for name in el.classes:
            found += self.index.get("." + name, [])
        if "id" in el.attrs:
            found += self.index.get("#" + el.attrs["id"], [])
        return found

    def read(self, html: str) -> dict:
        """The value of every rule on one page."""
        page = parse_html(html, self)

        def within(text: str, scope: _El) -> list[_El]:
            if text == SCOPE:
                return [scope]
            matches = page.found[text]
            first = bisect_right(matches, scope.place, key=lambda el: el.place)
            return matches[first : bisect_left(matches, scope.end, key=lambda el: el.place)]

        def value(rule: Field, scope: _El) -> str | None:
            found = next(filter(None, (within(text, scope) for text in rule.selectors())), [])
            if rule.which == "all":
                values = [v for v in (_value(el, rule) for el in found) if v is not None]
                return "".join(v + rule.sep for v in values) if rule.trailing else rule.sep.join(values)
            place = {"first": 0, "last": len(found) - 1}.get(rule.which, rule.which)
            return _value(found[place], rule) if found and place < len(found) else None

        row = {
            name: [{n: value(r, el) for n, r in rule.fields.items()} for el in page.found[rule.select]]
            if isinstance(rule, Records) else value(rule, page.root)
            for name, rule in self.spec.items()
        }
        for el in page.opened:
            el.parent = None  # no cycles, so the tree is freed now and not at some later garbage collection
        return row


def html_extract(html: Column | str, spec: dict, layout: Column | str | None = None) -> Column:
    """A struct read from each page with one parse per page.

    ``spec`` maps output names to ``Field`` rules (a string) or ``Records`` rules (an array of
    structs, in document order; ``posexplode`` gives each record its 0-based position). With
    ``layout`` given, ``spec`` instead maps each layout value (for example a source name) to its
    own rules; rows whose layout has no rules, and null pages, give a struct of nulls.
    """
    layouts = spec if layout is not None else {None: spec}
    schema = _spec_schema(layouts)
    names = schema.names
    kind = to_arrow_type(schema)
    compiled = {key: PageRules(rules) for key, rules in layouts.items()}

    def one(page, key):
        row = dict.fromkeys(names)
        if page is not None and key in compiled:
            row.update(compiled[key].read(page))
        return row

    def rows(pages, keys):
        for piece in _pieces(pages):
            part = pages[piece].to_pylist()
            part_keys = [None] * len(part) if keys is None else keys[piece].to_pylist()
            yield pa.array([one(p, k) for p, k in zip(part, part_keys, strict=True)], kind)

    if layout is None:

        @F.arrow_udf(schema)
        def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in batches:
                yield from rows(pages, None)

        return extract.asNondeterministic()(html)

    @F.arrow_udf(schema)
    def extract_by_layout(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, pages in batches:
            yield from rows(pages, keys)

    return extract_by_layout.asNondeterministic()(layout, html)


def _pieces(pages: pa.Array) -> list[slice]:
    """Where to cut a batch of pages into runs of about ``PIECE`` bytes."""
    ends = np.cumsum(pc.binary_length(pages).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // PIECE)) + 1).tolist()
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(pages)], strict=True)]


def html_records(html: Column | str, row_selector: str, fields: dict) -> Column:
    """An array of structs, one per element matching ``row_selector`` (null for a null page)."""
    return html_extract(html, {"records": Records(row_selector, fields)})["records"]


# The parser runs in Python workers, which may not have this package installed (a notebook or
# a cluster without the wheel); the UDFs therefore carry this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
