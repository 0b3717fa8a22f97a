"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    LONG_TEXT,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tickerloom.llm.tables import read_corpus_table
from tickerloom.sources.scratch import materialize

SYLLABLES = {"aa": "ka lo mi ne su ta ri vo", "bb": "sch ung ber pf ei keit zu ach"}


def document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None


CLEAN_DOCS = [
    document(n, generate_text(n, 150, SYLLABLES[lang]), lang, source)
    for n, (lang, source) in enumerate(
        [("aa", "web"), ("bb", "books"), ("aa", None)] * 12
    )
]
CLEAN_DOCS += [document(None, generate_text(50, 80), None), document(51, LONG_TEXT)]
LOW_QUALITY_DOCS = [
    document(100 + n, "!! ".join(generate_text(100 + n, 50).upper().split()))
    for n in range(12)
]
PASSAGE = generate_text(400, 30)
REMOVED_BY_STAGE = {
    "quality": [
        *LOW_QUALITY_DOCS,
        document(120, None),
        document(121, ""),
        document(None, None, None, None),
    ],
    "language": [document(200, "12 345 6. 78 9.")],
    "near_duplicates": [
        document(300, CLEAN_DOCS[0][1]),
        document(301, CLEAN_DOCS[2][1] + " Ka."),
        CLEAN_DOCS[5],
    ],
    "decontamination": [
        document(400, f"{generate_text(401, 45)} {PASSAGE} {generate_text(402, 45)}")
    ],
}


@pytest.fixture
def planted_dir(tmp_path):
    labels = [(n, 1, 0) for n in [*range(30), 200]] + [
        (row[0], 0, None) for row in LOW_QUALITY_DOCS[:8]
    ]
    documents = CLEAN_DOCS + sum(REMOVED_BY_STAGE.values(), [])
    return write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, PASSAGE)]
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = with_conflicting_columns(read_corpus_table(spark, planted_dir, "documents"))
    input_dtypes = docs.dtypes
    pending_removals = dict(REMOVED_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir))
        del pending_removals[name]
        assert docs.dtypes == input_dtypes
        expected = sorted_rows(CLEAN_DOCS + sum(pending_removals.values(), []))
        assert sorted_rows(row[:5] for row in docs.collect()) == expected, name

    blocks = corpus_pipeline.mix_into_blocks(spark, docs, planted_dir).collect()
    n_words = sum(len(row[1].split()) for row in CLEAN_DOCS)
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        1.5 * n_words, abs=2
    )
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        row[0] for row in CLEAN_DOCS
    }


def test_empty_input_produces_no_blocks_and_cleans_up_intermediates(
    spark, tmp_path, scratch_dir
):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
    assert len(list(scratch_dir.iterdir())) == 1
