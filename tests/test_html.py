"""The HTML extractor on pages written here, including broken markup."""

from __future__ import annotations

import gc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mediaflow.functions import html
from mediaflow.functions.html import SCOPE, Field, PageRules, Records, Selector, html_extract, parse_html


def first_text(html, selector):
    return PageRules({"x": Field(selector)}).read(html)["x"]


def elements(root):
    """All elements of a tree in document order."""
    found, stack = [], [root]
    while stack:
        el = stack.pop()
        found.append(el)
        stack.extend(c for c in reversed(el.children) if not isinstance(c, str))
    return found[1:]


def test_entities_unclosed_tags_and_scripts():
    page = ("<html><body><h1>Tom &amp; Jerry &amp</h1><div class='a b'><p>one<p>two</div>"
            "<script>var x = '</p>';</script><article>Body <b>bold</b></article>")
    assert first_text(page, "h1") == "Tom & Jerry &"
    assert first_text(page, "div.a.b") == "onetwo"
    assert first_text(page, "article") == "Body bold"
    assert first_text(page, "section") is None


def test_child_and_attribute_selectors():
    page = "<p data-testid='plot'><span>direct</span><i><span>nested</span></i></p>"
    rules = {"child": Records("p[data-testid=plot] > span", {"text": Field(SCOPE)}),
             "any": Records('p[data-testid="plot"] span', {"text": Field(SCOPE)})}
    found = PageRules(rules).read(page)
    assert [e["text"] for e in found["child"]] == ["direct"]
    assert [e["text"] for e in found["any"]] == ["direct", "nested"]


def test_rules_through_spark(spark):
    pages = [
        ("<h1>t</h1><a class='author'> Ann <em>x</em> / Bo </a>"
         "<ul><li class='i' data-id='7'><b>e1</b></li><li class='i' data-id='8'><b>e2</b></li></ul>",),
        (None,),
        ("<h1>only title</h1>",),
    ]
    rules = {
        "title": Field("h1"),
        "author": Field("a.author", own=True, strip=True),
        "missing": Field("h2"),
        "all": Field("b", which="all", sep="\n", trailing=True),
        "items": Records("li.i", {"id": Field(SCOPE, attr="data-id"), "label": Field("b")}),
    }
    df = spark.createDataFrame(pages, "html string")
    rows = [r["x"] for r in df.select(html_extract("html", rules).alias("x")).collect()]
    assert rows[0]["title"] == "t"
    assert rows[0]["author"] == "Ann/ Bo"
    assert rows[0]["missing"] is None
    assert rows[0]["all"] == "e1\ne2\n"
    assert [(i["id"], i["label"]) for i in rows[0]["items"]] == [("7", "e1"), ("8", "e2")]
    assert rows[1]["title"] is None
    assert rows[2]["all"] == "" and rows[2]["items"] == []


def test_deeply_nested_unclosed_tags():
    # A made-up broken page: thousands of unclosed tags nest deeper than Python's recursion limit.
    page = "<div>" * 5000 + "<p class='x'>deep &amp; text</p><script>skip</script>tail"
    assert first_text(page, "p.x") == "deep & text"
    assert first_text(page, "div") == "deep & texttail"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<>!/[]-'\"=abdivp&#;x?CDAT \n", max_size=80))
def test_parser_never_fails(page):
    parsed = parse_html(page, PageRules({"x": Field("div p", which="all")}))
    for el in elements(parsed.root):
        el.text()


SELECTORS = ["div", "p.k", "div p", "div > p", "#i", "b[t]", ".k b", "div.k.m", "*"]
TAGS = ["<div>", "<div class='k m'>", "</div>", "<p class=k>", "<p>", "</p>", "<b t=1>", "</b>", "<i id=i>", "</i>", "<br>", "a", "c &amp; "]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(TAGS), max_size=25).map("".join), st.lists(st.sampled_from(SELECTORS), min_size=2, max_size=4))
def test_rules_equal_a_search_of_the_whole_tree(page, selectors):
    """Rules that may stop the parse early, and repeated elements, against a plain search."""
    tree = elements(parse_html(page, PageRules({"rest": Field("none", which="all")})).root)

    def search(selector, inside=None):
        return [el.text() for el in tree if Selector(selector).matches(el)
                and (inside is None or any(el is d for d in elements(inside)))]

    a, b = selectors[:2]
    first = {s: Field(s) for s in selectors} | {"second": Field(a, which=1), "either": Field((a, b))}
    got = PageRules(first).read(page)
    for selector in selectors:
        assert got[selector] == next(iter(search(selector)), None)
    assert got["second"] == next(iter(search(a)[1:]), None)
    assert got["either"] == next(iter(search(a) or search(b)), None)
    records = PageRules({"r": Records(a, {"last": Field(b, which="last")})}).read(page)["r"]
    scopes = [el for el in tree if Selector(a).matches(el)]
    assert [r["last"] for r in records] == [next(iter(search(b, el)[::-1]), None) for el in scopes]


def test_parsing_stops_when_every_rule_is_answered():
    page = "<h1>t</h1><article>a</article><p>rest</p>" + "<p>more</p>" * 100
    answered = parse_html(page, PageRules({"title": Field("h1"), "body": Field("article")}))
    assert [el.tag for el in elements(answered.root)] == ["h1", "article"]
    missing = parse_html(page, PageRules({"title": Field("h1"), "body": Field("section")}))
    assert len(elements(missing.root)) == 103


def test_rejected_declaration_is_kept_as_text():
    assert first_text("<h1>a <![weird b</h1><p>x</p>", "h1") == "a <![weird b"


def test_read_pages_are_freed_at_once():
    """A worker's memory must not grow with the pages it has read since the last garbage collection."""
    rules = PageRules({"title": Field("h1"), "body": Field("article p")})
    pages = ["<h1>t</h1><article><p>one<p>two</article><p>rest", "<div><h1>unclosed<article><b>x", "<h2>none</h2>"]
    gc.collect()
    gc.disable()
    try:
        before = len(gc.get_objects())
        for page in pages * 50:
            rules.read(page)
        assert len(gc.get_objects()) - before < 50
    finally:
        gc.enable()


def test_batches_are_read_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(html, "PIECE", 100)
    pages = [(i, None if i % 7 == 0 else f"<h1>{i}</h1>" + "é" * (i % 90), "ab"[i % 2]) for i in range(300)]
    df = spark.createDataFrame(pages, "id int, html string, kind string").coalesce(1)
    by_kind = html_extract("html", {"a": {"x": Field("h1")}}, layout="kind")
    rows = df.select("id", html_extract("html", {"x": Field("h1")})["x"].alias("x"), by_kind["x"].alias("y")).collect()
    want = [None if i % 7 == 0 else str(i) for i in range(300)]
    assert [(r.id, r.x, r.y) for r in rows] == [(i, x, None if i % 2 else x) for i, x in enumerate(want)]
    assert df.where("id < 0").select(html_extract("html", {"x": Field("h1")})).count() == 0
    sizes = [len("é" * 30) * 2] * 10
    pieces = html._pieces(pa.array(["é" * 30] * 10))
    assert [sum(sizes[piece]) <= 160 for piece in pieces] == [True] * len(pieces) and len(pieces) > 4
