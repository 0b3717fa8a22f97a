"""Jobs that run the corpus operators on a directory of tables with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import measure_contamination
from tickerloom.llm.language import fit_languages
from tickerloom.llm.language_model import score_corpus
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.mixing import MixConfig, mix_sources
from tickerloom.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from tickerloom.llm.quality import QUALITY_THRESHOLD, fit_quality
from tickerloom.llm.search import build_index, search
from tickerloom.llm.tables import fold_id, read_corpus_table
from tickerloom.llm.token_counts import Vocabulary, attribute_tokens, sections_by_line

# License phrases whose exact matches `license_notices` counts separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

# Source weights cycle through 3, 1, 2 in source name order.
DEFAULT_MIX_CONFIG = MixConfig(
    weights=lambda sources: list(islice(cycle([3, 1, 2]), len(sources))),
    volume=1.5,
    max_epochs=2,
)


def _concat_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels outside fold 0."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_corpus_table(spark, data_dir, "labels").filter(fold_id() != 0)
    )
    scored = documents.select(
        "doc_id",
        (fold_id() == 0).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in every document. The score is the best match's similarity."""
    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _concat_distinct(F.col("base.label")).alias("base_labels"),
        _concat_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        "notices",
    )


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run a top-k BM25 search, using each document whose ID is a multiple of 100 as a query."""
    documents = read_corpus_table(spark, data_dir, "documents")
    queries = documents.filter("doc_id % 100 = 0").selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(build_index(documents), queries, k)


def tokens_by_line(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count BPE tokens per document and per line."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return attribute_tokens(
        documents, *sections_by_line(F.col("text")), Vocabulary.load(ranks_file)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_duplicate_groups(
        documents, SimilarityConfig(width=3, threshold=0.85)
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "component_size",
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources with the default config and report how many words each document contributes."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    ).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language with a model trained on the documents outside fold 0."""
    documents = read_corpus_table(spark, data_dir, "documents")
    prediction = fit_languages(documents.filter(fold_id() != 0)).identify(F.col("text"))
    return documents.select(
        "doc_id",
        (fold_id() == 0).alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        prediction["is_ambiguous"].alias("is_ambiguous"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark using ten-word windows."""
    report = measure_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(_concat_distinct(F.col("items").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the documents outside fold 1."""
    corpus = score_corpus(
        read_corpus_table(spark, data_dir, "documents"), fold_id() != 1
    )
    return corpus.scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.n_training_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
