"""Test parsing index constituents from HTML pages. All pages are synthetic."""

import html

from pyspark.sql import functions as F

from tests.support import make_df, timestamp_on_day, collect_sorted, values
from tickerloom.functions.html import decode_entities
from tickerloom.operators import pages


def table(*symbols: str) -> str:
    rows = "".join(f"<tr><td>{symbol}</td></tr>" for symbol in symbols)
    return f"<table><tr><th>Symbol</th></tr>{rows}</table>"


def parse_fetches(spark, *fetches):
    """Parse (status, html) responses for a single index, fetched on consecutive days."""
    rows = [
        (n, "IX", "url", timestamp_on_day(n), *fetch)
        for n, fetch in enumerate(fetches, start=1)
    ]
    return pages.parse_pages(make_df(spark, "constituent_pages", rows))


def test_extracts_first_symbol_column_of_first_rendered_table(spark):
    page = f"""
        <!-- {table("COMMENT")} --><script>show("{table("SCRIPT")}")</script>
        <TABLE class="a>b"><thead>
        <TR><TH>Old Symbol</TH><th><a href="#">Sym&#98;ol</a>\n</th><th>Symbol</th></TR></thead>
        <tr><td>x</td><td title='1 > 0'> <a href="/q?a&amp;b">AAA</a>\n&nbsp;</td></tr>
        <tr></tr><tr><td>short</td></tr><tr><td></td><td>&nbsp;</td></tr>
        <tr><th>x</th><td>b&period;B<br/></td><td>no</td></tr>
        <tr><td>x</td><td>&lt;b&gt; &amp;amp;</td></tr>
        <tr><td>x</td><td>AAA</td></tr>
        </TABLE >{table("LATER")}"""
    symbols_df = pages.explode_symbols(parse_fetches(spark, (200, page)))
    assert collect_sorted(symbols_df, "row_no", "ticker", "excluded") == [
        (1, "AAA", False),
        (5, "b.B", True),
        (6, "<b> &amp;", False),
        (7, "AAA", False),
    ]


def test_decode_entities_matches_html_unescape(spark):
    texts = [
        "",
        "A&amp;B &Eacute;&Afr;&apos;",
        "&#46;&#x2D;&#X1F600;&#0065;",
        "&#0;&#xD800;&#x110000;&#9999999;",
        "A&B &; &bogus; &#;",
    ]
    df = make_df(spark, "id int, text string", enumerate(texts))
    decoded = values(
        df.withColumn("text", decode_entities(F.col("text"))), "text", "id"
    )
    assert decoded == [html.unescape(text) for text in texts]


def test_page_validation_reports_first_failed_check(spark):
    cases = {
        (None, table("A")): "no_response",
        (400, table("A")): "http_error",
        (200, None): "no_table",
        (200, "<tablet>Symbol</tablet>"): "no_table",
        (200, "<table></table>" + table("A")): "no_symbol_column",
        (200, table("A").replace("Symbol", "symbol")): "no_symbol_column",
        (200, table(" ", "&nbsp;")): "no_symbols",
        (399, table("A")): "ok",
    }
    assert values(parse_fetches(spark, *cases), "verdict", "page_id") == list(
        cases.values()
    )


def test_universe_ignores_failed_fetches_and_excludes_class_b_by_substring(spark):
    current_page = table("AAA", "BBB.B", "CC.BX", "DD.A", "EE-B", "AAA")
    parsed_df = parse_fetches(
        spark,
        (200, table("OLD")),
        (200, current_page),
        (200, table()),
        (503, table("ERR")),
    )
    assert collect_sorted(pages.get_current_universe(parsed_df)) == [
        ("AAA",),
        ("DD.A",),
        ("EE-B",),
    ]


def test_rejoining_ticker_starts_new_membership_interval(spark, either_plan):
    snapshots = [
        table("A", "B"),
        None,
        table("A", "B", "B"),
        table("B"),
        table("A", "B"),
    ]
    valid_df = pages.filter_valid_pages(
        parse_fetches(spark, *((200, page) for page in snapshots))
    )
    assert collect_sorted(
        pages.build_membership_intervals(valid_df, largest=5).drop("index_code")
    ) == [
        ("A", 1, timestamp_on_day(1), timestamp_on_day(4), 2),
        ("A", 5, timestamp_on_day(5), None, 1),
        ("B", 1, timestamp_on_day(1), None, 4),
    ]
