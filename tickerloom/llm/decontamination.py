"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.phrase_index import PhraseIndex
from tickerloom.llm.tables import ROW_KEY, drop_rows
from tickerloom.llm.words import ALPHANUMERIC_TOKENIZER
from tickerloom.operators.joins import join_lookup
from tickerloom.operators.ordered import before
from tickerloom.operators.parsing import with_columns_once
from tickerloom.sources.scratch import materialize, scratch_scope


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct n-grams of `width` words as (item_id, phrase_id, terms).

    A non-empty item with fewer than `width` words produces a single n-gram.
    """
    if width < 1:
        raise ValueError(f"a window needs at least one word, got {width}")
    items = benchmark.select("item_id", "text")
    items = with_columns_once(items, words=ALPHANUMERIC_TOKENIZER.words(F.col("text")))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    terms = F.slice("words", "start", width)
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.xxhash64(terms).alias("phrase_id"), terms.alias("terms"))
        .distinct()
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words in each document that are covered by at least one exact match."""
    window = Window.partitionBy("row_id").orderBy("first_word", "last_word")
    first_new_word = F.greatest(
        "first_word", F.max("last_word").over(before(window)) + 1
    )
    n_new_words = F.greatest(F.lit(0), F.col("last_word") - first_new_word + 1).alias(
        "fresh"
    )
    counts_df = matches.filter("gaps = 0").select("row_id", n_new_words)
    return counts_df.groupBy("row_id").agg(F.sum("fresh").alias("n_hit"))


def _aggregate_matched_items(matches: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Collect item IDs per document: exact matches in `items`, and all matches in `close_items`."""
    items_by_phrase = ngrams.groupBy("phrase_id").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    phrase_matches = matches.select("row_id", "phrase_id", "first_word", "gaps")
    return (
        join_lookup(phrase_matches, materialize(items_by_phrase), ["phrase_id"])
        .select("row_id", "gaps", F.explode_outer("item_ids").alias("item_id"))
        .groupBy("row_id")
        .agg(
            F.collect_set(F.when(F.col("gaps") == 0, F.col("item_id"))).alias("items"),
            F.collect_set("item_id").alias("close_items"),
        )
    )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Measure n-gram overlap between `documents` (doc_id, text) and `benchmark` (item_id, text).

    An n-gram is `width` consecutive lowercased words of an item, or the whole item if shorter.
    Returns each row's `doc_id` and row key, `n_words`, `n_hit` (words covered by an exact n-gram
    match), the sorted `items` with an exact match, and the `near_items` that match only with up to
    `slop` inserted words. Use `PhraseIndex.find` to get individual matches.

    Null or empty text in either input has no words. Rows that share an item ID count as one item,
    and an item with a null ID counts toward `n_hit` but is not listed. Null and duplicate document
    IDs are preserved.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        index = PhraseIndex.build(documents)
        ngrams = materialize(benchmark_windows(benchmark, width))
        matches = index.find(ngrams.select("phrase_id", "terms").distinct(), slop)
        match_summary = _aggregate_matched_items(matches, ngrams).join(
            _count_matched_words(matches), "row_id", "left"
        )
        exact_items, matched_items = (
            F.coalesce(name, F.array()) for name in ("items", "close_items")
        )
        return persist_result(
            index.documents()
            .join(match_summary, "row_id", "left")
            .select(
                "doc_id",
                *ROW_KEY,
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.sort_array(exact_items).alias("items"),
                F.sort_array(F.array_except(matched_items, exact_items)).alias(
                    "near_items"
                ),
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match a benchmark n-gram with at most `slop` gaps, preserving all columns."""
    report = measure_contamination(documents, benchmark, width, slop)
    return drop_rows(documents, report.filter("n_hit > 0 OR size(near_items) > 0"))
