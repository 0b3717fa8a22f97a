"""Five-stage pipeline that turns raw documents into mixed training blocks.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.language import fit_languages, filter_by_language
from tickerloom.llm.mixing import mix_sources
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.quality import fit_quality, filter_by_quality
from tickerloom.llm.queries import DEFAULT_MIX_CONFIG
from tickerloom.llm.tables import read_corpus_table
from tickerloom.sources.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents rejected by a classifier trained on `labels`.

    If no documents are labelled, every text with at least one word is kept.
    """
    return filter_by_quality(
        docs, fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have an unknown or ambiguous language.

    The model is trained on documents with a language label. If there are none, the result is empty.
    """
    return filter_by_language(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Exact duplicate rows are reduced to one. Null and blank texts never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a `benchmark` item, or an entire shorter item.

    Null and blank texts are kept. If the benchmark is empty, no rows are dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into text blocks using the default config and add each block's `doc_ids`.

    A null source is treated as a separate source. Input with no words produces no blocks.
    """
    return mix_sources(docs, DEFAULT_MIX_CONFIG).blocks.withColumn(
        "doc_ids", F.col("spans.doc_id")
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
