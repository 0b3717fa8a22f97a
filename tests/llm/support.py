"""Synthetic corpus helpers and pure-Python reference tokenizers."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table, make_df
from tickerloom.llm.tables import CORPUS_SCHEMAS
from tickerloom.sources.tables import table_path

TEXT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block document draw found key label lengths n node number part position root row row_id score
    sections segment size slice start state terms text_hash use words
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate sentences in a synthetic language built from `syllables`."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, n_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = generate_text(99, 60_000)

# Null, blank and very long texts, duplicate rows and IDs, and confusable characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\v\f\r "),
    (904, LONG_TEXT),
    (905, "Twice the same row"),
    (905, "Twice the same row"),
    (906, "One id"),
    (906, "with two texts"),
    (None, "A row without an id"),
    (None, None),
    (-907, "İÉ x \x00\x1c\x85 \U0001f600 KK_a"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def texts(spark: SparkSession, rows, n_partitions: int = 2) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows).repartition(n_partitions)
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def write_corpus(output_dir: Path, **tables) -> str:
    """Write the corpus tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(str(output_dir), name)
        )
    return str(output_dir)


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()
