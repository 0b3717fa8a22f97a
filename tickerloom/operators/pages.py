"""Index membership from fetched pages whose first table lists the members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import html
from tickerloom.operators import ordered
from tickerloom.operators.parsing import with_columns_once

SYMBOL_HEADER = "Symbol"

# Symbols containing this substring are thinly traded B share classes, excluded from universes.
EXCLUDED_SHARE_CLASS = ".B"


def is_excluded(ticker: Column) -> Column:
    """Return whether a symbol is excluded from universes."""
    return ticker.contains(EXCLUDED_SHARE_CLASS)


def filter_investable_symbols(symbols: Column | str) -> Column:
    """Remove excluded share classes from an array of symbols."""
    return F.filter(symbols, lambda symbol: ~is_excluded(symbol))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page of a batch or stream into its symbols and a `verdict`.

    `cells` has the symbol column's text for every row after the header, including blanks and
    duplicates. `symbols` has the distinct nonblank values, and is empty unless the verdict is "ok".
    """
    response_html = F.when(F.col("http_status") < 400, F.col("html"))
    header = F.transform(html.row_cells(F.get("rows", 0)), html.cell_text)
    symbol_index = (F.array_position(header, SYMBOL_HEADER) - 1).cast("int")
    cells = F.transform(
        F.slice("rows", 2, F.size("rows")),
        lambda row: html.cell_text(F.get(html.row_cells(row), F.col("symbol_index"))),
    )
    parsed = with_columns_once(pages, markup=html.first_table(response_html))
    parsed = with_columns_once(parsed, rows=html.table_rows(F.col("markup")))
    parsed = with_columns_once(parsed, symbol_index=symbol_index)
    parsed = with_columns_once(
        parsed, cells=F.when(F.col("symbol_index") >= 0, cells).otherwise(F.array())
    )
    verdict_sql = """
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN markup IS NULL OR markup = '' THEN 'no_table'
             WHEN coalesce(symbol_index, -1) < 0 THEN 'no_symbol_column'
             WHEN size(symbols) = 0 THEN 'no_symbols'
             ELSE 'ok'
        END"""
    return (
        parsed.withColumn(
            "symbols", F.array_distinct(F.filter("cells", lambda cell: cell != ""))
        )
        .withColumn("verdict", F.expr(verdict_sql))
        .drop("html", "markup", "rows", "symbol_index")
    )


def filter_failed_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that yield no members, with the columns needed to retry the fetch."""
    return parsed.filter("verdict != 'ok'").select(
        "page_id", "index_code", "url", "fetched_at", "http_status", "verdict"
    )


def filter_valid_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that list members."""
    return parsed.filter("verdict = 'ok'").select(
        "index_code", "page_id", "fetched_at", "symbols"
    )


def explode_symbols(parsed: DataFrame) -> DataFrame:
    """Return one row per nonblank symbol cell, with its row number in the table."""
    cells = parsed.select(
        "page_id", "index_code", F.posexplode("cells").alias("index", "ticker")
    )
    return cells.filter(F.col("ticker") != "").select(
        "page_id",
        (F.col("index") + 1).alias("row_no"),
        "index_code",
        "ticker",
        is_excluded(F.col("ticker")).alias("excluded"),
    )


def _latest_page() -> Column:
    return F.max_by(F.struct("page_id", "fetched_at", "symbols"), "page_id").alias(
        "page"
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest of each index's valid pages, so a failed fetch never empties an index."""
    return (
        pages.groupBy("index_code").agg(_latest_page()).select("index_code", "page.*")
    )


def members(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per page and investable ticker."""
    ticker = F.explode(filter_investable_symbols("symbols")).alias("ticker")
    return pages.select("index_code", ticker, "page_id", "fetched_at")


def get_current_universe(parsed: DataFrame) -> DataFrame:
    """Return the distinct investable tickers currently in any index."""
    return (
        members(get_latest_pages(filter_valid_pages(parsed)))
        .select("ticker")
        .distinct()
    )


def build_membership_intervals(pages: DataFrame, largest: int) -> DataFrame:
    """Return one row per run of an index's consecutive valid pages that list a ticker.

    Consecutive pages are diffed as arrays, so only additions and removals become rows rather than
    every member of every page. `largest` is an upper bound on the number of pages per index.
    """
    numbered_pages = ordered.scan(
        pages,
        ["index_code"],
        ["page_id"],
        largest,
        page_no=ordered.position(),
        n_all=ordered.group_size(),
        listed_before=ordered.lag_value(F.col("symbols")),
    )

    def build_change_events(tickers: Column, added: bool) -> Column:
        return F.transform(
            tickers,
            lambda ticker: F.struct(
                ticker.alias("ticker"), F.lit(added).alias("joins")
            ),
        )

    current_symbols = F.col("symbols")
    prev_symbols = F.coalesce("listed_before", F.array())
    adds = build_change_events(
        F.array_except(current_symbols, prev_symbols), added=True
    )
    drops = build_change_events(
        F.array_except(prev_symbols, current_symbols), added=False
    )
    changes = numbered_pages.select(
        "index_code",
        "page_id",
        "fetched_at",
        "page_no",
        "n_all",
        F.inline(F.concat(adds, drops)),
    )
    paired_changes = ordered.scan(
        changes,
        ["index_code", "ticker"],
        ["page_no"],
        largest,
        departure=ordered.lead_value(F.struct("page_no", "fetched_at")),
    )
    return paired_changes.filter("joins").select(
        "index_code",
        "ticker",
        F.col("page_id").alias("first_page_id"),
        F.col("fetched_at").alias("joined_at"),
        F.col("departure.fetched_at").alias("left_at"),
        F.expr("coalesce(departure.page_no, n_all + 1) - page_no AS n_pages"),
    )


def get_effective_pages(pages: DataFrame) -> DataFrame:
    """Return the valid pages that were their index's latest at the end of their fetch date."""
    daily_pages = pages.groupBy(
        "index_code", F.col("fetched_at").cast("date").alias("day")
    )
    running_window = ordered.so_far(Window.partitionBy("index_code").orderBy("day"))
    return (
        daily_pages.agg(_latest_page())
        .withColumn("newest_id", F.max("page.page_id").over(running_window))
        .filter("page.page_id = newest_id")
        .select("index_code", "page.*")
    )
