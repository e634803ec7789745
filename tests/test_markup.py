"""Tests for individual HTML parsing rules, plus fuzz tests against the standard library's parser."""

import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storesift.functions import markup
from storesift.functions.markup import (
    attribute,
    count,
    each,
    html,
    plain,
    record,
    text,
    texts,
)
from tests.support.odd_tables import CONTENTS, VOTES
from tests.support.plain_html import parse
from tests.support.tables import assert_rows

HTML_FRAGMENTS = [
    *(
        "<div>",
        "<DIV class='a b'>",
        "<div id=x>",
        '<p class="b" k="1 > 0">',
        "<p K=v&amp;w>",
    ),
    *(
        "<i k>",
        "<br>",
        "<img k='2'/>",
        "<p/>",
        "<i k=/>",
        "</div>",
        "</DIV >",
        "</p>",
        "</i>",
    ),
    *(
        "</br>",
        "<!-- <p> -->",
        "<script>'</p><i>'</script>",
        "<style>i{}</style>",
        "<!DOCTYPE x>",
    ),
    *("one", " two\n", "&lt;&eacute;&#65;", "a < b"),
]
SELECTORS = [
    *(
        "div",
        "p",
        ".a",
        ".b.a",
        "#x",
        "[k]",
        "p[k*='1']",
        "div div",
        "div .b i",
        "#x i",
    ),
    *("div:not(#x) p", "p:last-child", "div:last-child i", "div *[k]:last-child"),
]
PAGES = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join)


def build_all_extractors(css):
    return record(
        k=attribute(css, "k"),
        html=html(css),
        text=text(css),
        texts=texts(css),
        all=each(css, record(plain=plain(), inner=texts("*"))),
        rest=plain(without=[css, "i"]),
    )


def extract_all_with_reference(page, css):
    tree = parse(page)
    return dict(
        k=tree.attr(css, "k"),
        html=tree.html(css),
        text=tree.text(css),
        texts=tree.texts(css),
        all=[
            dict(plain=match.plain(), inner=match.texts("*"))
            for match in tree.select(css)
        ],
        rest=tree.plain(without=tree.select(css) + tree.select("i")),
    )


def read(page, field):
    return markup.read_pages(pa.array([page]), field)[0].as_py()


@pytest.mark.parametrize(
    ("page", "field", "expected"),
    [
        ("<a></a><a href=''></a><a href=x>", attribute("a", "href"), ""),
        ("<a HREF=1 href=2>", attribute("A", "Href"), "1"),
        (
            "<a k='?a&copy=1&region&amp;b&#38;&lt'>",
            attribute("a", "k"),
            "?a&copy=1&region&b&<",
        ),
        ("<a href=/x/>text</a>", text("a"), "text"),
        ('<a href="x"/>text</a>', text("a"), "text"),
        (
            "<p>&#1;&#xFFFE;&#0;&#128;&amp;lt;&notit;</p>",
            text("p"),
            "\x01\ufffe\ufffd€&lt;¬it;",
        ),
        ("<a data-k=1 t=' k=2' u=k=3 v='x'k = 4>", attribute("a", "k"), "4"),
        ("<a k='a.b'><a k='a b'><a k='a+b'>", count("[k*='a.b']"), 1),
        ("<a k='x'><a k>", count("[k*='']"), 0),
        ("<p class=A>", count(".a"), 0),
        ("<p><b>wrapped</b></p>", text("p"), None),
        ("<p></p><p> second </p>", text("p"), " second "),
        ("<p>a<!-- -->b</i>c<p>d</p>e", texts("p"), ["a", "b", "c", "d", "e"]),
        ("<div><P id=a>open<br></div>after", html("p"), "<P id=a>open<br>"),
        ("<p>cut <a href='x>", record(p=plain("p"), a=count("a")), dict(p="cut", a=0)),
        ("<!-- never closed <p>", count("p"), 0),
        ("<script>never closed <p>", count("p"), 0),
        ("<script type=json>{&amp;}</script>", text("script"), "{&amp;}"),
        (
            "<li><p k=1></p><br></li><li><p k=2></p>text</li>",
            attribute("p:last-child", "k"),
            "2",
        ),
        ("<b><p><i>x</i></p></b>", each("p", text("b i")), [None]),
        ("<p>a<p>b</p>", each("p", plain("")), ["a b", "b"]),
        ("a<i>b<i>c</i>d</i>e<i>f", plain("", without=["i"]), "a e"),
        ("a&nbsp;&amp;lt;&am<b>p;", plain(""), "a &lt;&am p;"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", text("p"), "�A"),
    ],
    ids=lambda value: value[:40] if isinstance(value, str) else "",
)
def test_parsing_rules(page, field, expected):
    assert read(page, field) == expected


@pytest.mark.parametrize(
    "css",
    [
        "a > b",
        "a, b",
        "a + b",
        "a:first-child",
        "[k=v]",
        "[k*='v]",
        ":not(.a)",
        "a::text",
        "#",
    ],
)
def test_unsupported_selector_raises(css):
    with pytest.raises(ValueError, match="unsupported selector"):
        html(css)


@pytest.mark.parametrize("css", SELECTORS)
def test_random_pages_match_reference_parser(css, monkeypatch):
    monkeypatch.setattr(markup, "BYTES_PER_INDEX", 50_000)
    rng = random.Random(css)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(31))) for _ in range(3_000)
    ]

    actual = markup.read_pages(pa.array(pages), build_all_extractors(css)).to_pylist()

    assert dict(zip(pages, actual)) == {
        page: extract_all_with_reference(page, css) for page in pages
    }


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | PAGES, max_size=4), st.sampled_from(SELECTORS))
def test_pages_in_batch_are_parsed_independently(pages, css):
    actual = markup.read_pages(
        pa.array(pages, pa.string()), build_all_extractors(css)
    ).to_pylist()
    assert actual == [
        None if page is None else extract_all_with_reference(page, css)
        for page in pages
    ]


@pytest.mark.parametrize(
    "ending", ["<", "<p", "<p k='", "<p k='>", "<!-- ", "<script>", "</"]
)
def test_truncated_page_does_not_affect_next_page(ending):
    pages = pa.array([f"<i>one{ending}", "'>--></script><p>two</p></i>three"])
    actual = markup.read_pages(pages, record(i=texts("i"), p=texts("p"))).to_pylist()
    assert actual == [
        dict(i=["one<" if ending == "<" else "one"], p=[]),
        dict(i=[], p=["two"]),
    ]


def test_invalid_utf8_does_not_fail_batch():
    pages = pa.array([b"<p k='\xff'>&lt;\xff</p>", b"<p>sound</p>"]).view(pa.string())
    assert markup.read_pages(pages, plain()).to_pylist() == ["<\ufffd", "sound"]


@pytest.mark.parametrize(
    "piece",
    [
        "<b>",
        "<b></i>",
        "<a k='",
        "<!--",
        "<script><",
        "<p class=a>x",
        "<",
        "&",
        "<a k=",
    ],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.monotonic()
    read(
        piece * 100_000,
        record(a=texts(".a p:last-child"), b=html("b b"), all=plain("")),
    )
    assert time.monotonic() - start_time < 10


def test_plain_text_column_matches_reference_parser(spark):
    long_page = "<p title='>'>word </p><script>a<b</script>" * 20_000 + "last"
    pages = [
        *VOTES,
        *CONTENTS,
        *(a + b for a in HTML_FRAGMENTS for b in HTML_FRAGMENTS),
        long_page,
    ]
    df = spark.createDataFrame(pa.table({"page": pages}))
    assert_rows(
        df.select("page", markup.plain_text(F.col("page"))),
        [(page, None if page is None else parse(page).plain()) for page in pages],
    )


def test_read_returns_typed_nested_columns(spark):
    df = spark.createDataFrame(pa.table({"page": ["<p k=1>a</p><p>", "", None]}))
    paragraphs = each("p", record(k=attribute("", "k"), own=texts("")))
    result_df = df.select(markup.read("page", paragraphs))
    assert result_df.dtypes[0][1] == "array<struct<k:string,own:array<string>>>"
    assert [row[0] for row in result_df.collect()] == [
        [("1", ["a"]), (None, [])],
        [],
        None,
    ]
