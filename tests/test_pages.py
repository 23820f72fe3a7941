"""Tests for HTML element extraction. The malformed markup is synthetic."""

import re
from html.parser import HTMLParser

import pytest

from candlemill.functions.markup import find_element_texts
from candlemill.operators.pages import extract_page_quotes
from candlemill.plans import quality
from candlemill.plans.common_sql import BARS
from tests.building import MARKET_OPEN, table, collect_sorted_tuples
from tests.comparing import run_sql


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ('<div class="big q">a<div>b</div></div>c', ["ab"]),
        ("<DIV CLASS=q>a</Div><div class='x\tq'></div>", ["a", ""]),
        ("<div class=q>a<div class=q>b</div>c</div>", ["abc", "b"]),
        ('<div title="a > b class=x" class = "q">a</div>', ["a"]),
        (
            '<div class=Q></div><div class=q-old></div><div data-class=q title=" class=q "></div><p class=q></p>',
            [],
        ),
        (
            "<div class=q>a<!-- <div class=q>b --><style>c</style><script>'<div class=q></div>'</SCRIPT >d</div>",
            ["ad"],
        ),
        (
            "<div class=q>&lt;b&gt;&nbsp;&#9650;&amp;amp; &am<b>p; 1 < 2\n</div>",
            ["<b>\xa0▲&amp; &amp; 1 < 2\n"],
        ),
        ("<section><div class=q>a<br>b</section>c", ["ab"]),
        ("<div class=q>a</span></br><i>b</div>c", ["ab"]),
        ('<div class="q"/>a', [""]),
        ("<div class=q>a<![odd]>b<?pi?>c", ["abc"]),
        ("<div class=q>a<!-- <div class=q>b", ["a"]),
        ("<div class=q>a<script>b<div class=q>", ["a"]),
        ('<div class=q>a<div class="q', ["a"]),
        ("", []),
    ],
)
def test_find_element_texts(html, texts):
    assert find_element_texts(html, "div", "q") == texts


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script ", "<b>", "</b>", "<"]
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    assert len(find_element_texts("<div class=q>" + piece * 200_000, "div", "q")) == 1


def test_quotes_require_valid_price_as_second_token(spark):
    texts = [
        "A 1,254.29 +0.3%",
        "\n b&nbsp;7",
        "C 1.",
        "D .5",
        "E 1.2.3",
        "F １２",
        "G n/a",
        "12.5",
        "H 3,",
    ]
    html = "".join(f"<div class=stock-class>{text}</div>" for text in texts)
    pages = [{"page_id": 1, "fetched_at": MARKET_OPEN, "html": html}, {"page_id": 2}]
    quotes_df = extract_page_quotes(table(spark, "quote_pages", pages))
    assert collect_sorted_tuples(quotes_df, "position", "ticker", "price") == [
        (0, "A", 1254.29),
        (1, "b", 7),
        (8, "H", 3),
    ]


class DivTextParser(HTMLParser):
    """Reference implementation for well-formed pages, based on the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.texts, self.open_divs = [], []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self.open_divs.append([])
            if "stock-class" in (dict(attrs).get("class") or "").split():
                self.texts.append(self.open_divs[-1])

    def handle_endtag(self, tag):
        if tag == "div" and self.open_divs:
            self.open_divs.pop()

    def handle_data(self, data):
        if not self.cdata_elem:
            for fragments in self.open_divs:
                fragments.append(data)


def expected_elements(data_dir):
    for page in run_sql(
        "SELECT * FROM quote_pages ORDER BY page_id", data_dir
    ).to_pylist():
        for position, fragments in enumerate(DivTextParser(page["html"]).texts):
            yield page, position, "".join(fragments)


def test_page_elements_match_stdlib_parser(spark, wide_market):
    expected = [
        (page["page_id"], position, text)
        for page, position, text in expected_elements(wide_market)
    ]
    assert collect_sorted_tuples(quality.page_elements(spark, wide_market)) == expected


def test_quote_checks_match_reference_implementation(spark, wide_market):
    bars = run_sql(
        f"WITH {BARS} SELECT * FROM bars WHERE low_price + high_price IS NOT NULL",
        wide_market,
    ).to_pylist()
    price_ranges = {
        (bar["ticker"], bar["bar_date"]): (bar["low_price"], bar["high_price"])
        for bar in bars
    }
    expected = []
    for page, position, text in expected_elements(wide_market):
        tokens = text.split()
        fetch_date = page["fetched_at"].date()
        if len(tokens) > 1 and re.fullmatch(r"[0-9][0-9,]*(\.[0-9]+)?", tokens[1]):
            price = float(tokens[1].replace(",", ""))
            bounds = price_ranges.get((tokens[0], fetch_date))
            status = (
                "no_bar"
                if not bounds
                else "inside" if bounds[0] <= price <= bounds[1] else "outside"
            )
            expected.append(
                (page["page_id"], position, tokens[0], price, fetch_date, status)
            )
    assert (
        collect_sorted_tuples(quality.page_quotes_check(spark, wide_market)) == expected
    )
