"""Tests for the quality classifier, language identification, and their shared solver and sampler."""

from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    generate_text,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df
from tickerloom.llm import queries
from tickerloom.llm.language import (
    LanguageIdentifier,
    build_codewords,
    fit_languages,
    filter_by_language,
)
from tickerloom.llm.linear import (
    SampleSize,
    SparseRows,
    fit_hinge,
    collect_labelled_sample,
)
from tickerloom.llm.quality import fit_quality, filter_by_quality, log_count_ratios
from tickerloom.llm.tables import fold_id, read_corpus_table

LABEL_SCHEMA = "doc_id bigint, quality int"
EXAMPLE_SCHEMA = "text string, label int"
LANGUAGE_SCHEMA = "text string, lang string"

# Synthetic languages. Six classes are enough to trigger random codeword generation.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo",
    "bb": "sch ung ber pf ei keit",
    "cc": "eau oi ment é que ier",
    "dd": "да ло ми ж ну ст",
    "ee": "山 川 の は 日 本",
    "ff": "wy th dd ll gw yn",
}


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 40).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:8] * 5)),
    ]
    return variants[seed % 3]


def test_solver_maximizes_margin_and_respects_cost():
    features = SparseRows(
        np.array([0, 0]), np.array([3, 1], np.float32), np.array([1, 1])
    )
    targets = np.array([[1.0, -1.0], [-1.0, 1.0]])
    hard_margin = fit_hinge([features], targets, cost=100, tolerance=1e-4)
    assert hard_margin.converged
    assert_allclose(
        [hard_margin.weights[0], hard_margin.biases], [[1, -1], [-2, 2]], atol=1e-2
    )
    # The second dual variable is clipped at cost=1, so the first is 0.5.
    soft_margin = fit_hinge([features], targets, cost=1, tolerance=1e-4)
    assert_allclose(
        [soft_margin.weights[0, 0], soft_margin.biases[0]], [0.5, -0.5], atol=1e-3
    )
    assert not fit_hinge([features], targets, cost=100, max_epochs=1).converged


def test_sample_respects_size_limits_and_retains_rare_labels(spark):
    rows = [(f"text {n:03}", 0) for n in range(300)] + [("a rarity", 1)] * 500
    examples = make_df(spark, EXAMPLE_SCHEMA, rows)
    row_limited = collect_labelled_sample(examples, SampleSize(rows=20))
    assert Counter(row_limited["label"].to_pylist()) == {0: 19, 1: 1}
    assert collect_labelled_sample(
        examples.repartition(3), SampleSize(text_bytes=165)
    ).equals(row_limited)


def test_log_count_ratios_count_feature_presence_in_every_example(spark):
    examples = make_df(spark, EXAMPLE_SCHEMA, [("fine", 1)] * 3 + [("poor", 0)])
    ratios = log_count_ratios(examples, smoothing=1)
    # The features are the two words and their shared word shape.
    expected = np.log(np.array([1, 4, 4]) / 9) - np.log(np.array([2, 2, 1]) / 5)
    assert_allclose(np.sort(ratios[ratios != 0]), expected, rtol=1e-6)


def test_scores_quality_of_unseen_and_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 5 + 3 * n) if n % 4 else generate_corrupted_text(n))
        for n in range(160)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)]
    labels += [(0, 1), (1, 1), (2, None), (None, 0), (901, 1), (5_000, 0)]
    documents = texts(spark, rows + EDGE_CASE_ROWS)
    model = fit_quality(documents, make_df(spark, LABEL_SCHEMA, labels))
    scores = documents.select("doc_id", model.score(F.col("text"))).collect()
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert [score_by_id[n] >= 0.3 for n in range(120, 160)] == [
        n % 4 > 0 for n in range(120, 160)
    ]
    assert (
        score_by_id[901] == score_by_id[902] == score_by_id[903] == 0
        and score_by_id[904] >= 0.3
    )

    filtered_df = filter_by_quality(documents, model)
    assert filtered_df.schema == documents.schema
    assert filtered_df.count() == sum(score >= 0.3 for _, score in scores)


@pytest.mark.parametrize(
    "marks, low, high", [([], 0.5, 0.5), ([1], 0.9, 1), ([0], 0, 0.1)]
)
def test_scores_quality_with_fewer_than_two_classes(spark, marks, low, high):
    documents = texts(spark, [(0, "Some words."), (1, generate_corrupted_text(1))])
    model = fit_quality(documents, make_df(spark, LABEL_SCHEMA, list(enumerate(marks))))
    assert all(
        low <= score <= high
        for (score,) in documents.select(model.score("text")).collect()
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 40])
def test_codewords_correct_errors(n_languages):
    codewords = build_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()
    model = LanguageIdentifier(
        list(range(n_languages)), codewords, None, np.ones(codewords.shape)
    )
    corrupted = codewords.copy()
    corrupted[:, : (distances.min() - 1) // 2] *= -1
    assert model.decode(corrupted)[0].tolist() == list(range(n_languages))
    assert model.decode(np.zeros((1, codewords.shape[1]))) == ([0], [0])


def test_decode_downweights_unreliable_bits():
    codewords = build_codewords(3)
    margins = np.array([[3.0, -1.0, -1.0]])
    weights = np.full((3, 3), 1 / 3)
    assert LanguageIdentifier(list("abc"), codewords, None, weights).decode(margins)[
        0
    ] == [0]
    weights[2] = [0.0, 0.5, 0.5]
    assert LanguageIdentifier(list("abc"), codewords, None, weights).decode(margins)[
        0
    ] == [2]


def test_identifies_language_of_unseen_and_edge_case_rows(spark):
    def generate_samples(seeds):
        return [
            (generate_text(n, 30, syllables), lang)
            for lang, syllables in SYLLABLES.items()
            for n in seeds
        ]

    training = generate_samples(range(12)) * 2 + [
        (None, "xx"),
        ("1 2 3", "yy"),
        ("Unlabelled", None),
    ]
    model = fit_languages(
        with_conflicting_columns(make_df(spark, LANGUAGE_SCHEMA, training))
    )
    assert model.languages == list(SYLLABLES)

    undetermined_rows = [
        (text, "und") for text in (None, "", " \n", "12 + 3 = 15 € \U0001f600")
    ]
    rows = (
        generate_samples(range(20, 25)) * 2
        + undetermined_rows
        + [(EDGE_CASE_ROWS[3][1], "aa")]
    )
    documents = with_conflicting_columns(make_df(spark, LANGUAGE_SCHEMA, rows))
    for lang, prediction in documents.select(
        "lang", model.identify(F.col("text"))
    ).collect():
        assert (prediction.lang, prediction.is_ambiguous) == (lang, lang == "und")
        assert 0 <= prediction.score <= (lang != "und")
    assert filter_by_language(documents, model).count() == len(rows) - len(
        undetermined_rows
    )
    assert filter_by_language(documents, model, ["bb"]).count() == 10


def test_text_matching_two_languages_is_ambiguous(spark):
    training = [("aaa", "x"), ("bbb", "y"), ("ccc", "x"), ("ccc", "y")]
    model = fit_languages(make_df(spark, LANGUAGE_SCHEMA, training), cost=0.1)
    assert sorted_rows(
        filter_by_language(make_df(spark, LANGUAGE_SCHEMA, training), model).collect()
    ) == [
        ("aaa", "x"),
        ("bbb", "y"),
    ]


@pytest.mark.parametrize(
    "training, expected",
    [([], ("und", 0, True)), ([("Only one", "xx")], ("xx", 1, False))],
)
def test_handles_fewer_than_two_languages(spark, training, expected):
    model = fit_languages(make_df(spark, LANGUAGE_SCHEMA, training))
    assert (
        spark.range(1).select(model.identify(F.lit("Any text"))).first()[0] == expected
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    documents, labels = (
        read_corpus_table(spark, sample_dir, n) for n in ("documents", "labels")
    )
    is_held_out = fold_id() == 0
    mislabelled_dir = write_corpus(
        tmp_path,
        documents=documents.withColumn(
            "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
        ).collect(),
        labels=labels.withColumn(
            "quality", F.abs(F.col("quality") - is_held_out.cast("int"))
        ).collect(),
    )
    quality_df = (
        queries.quality_scores(spark, mislabelled_dir)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    class_accuracies = (
        quality_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(class_accuracies) == 2 and all(
        accuracy >= 0.95 for _, accuracy in class_accuracies
    )
    language_df = (
        queries.document_languages(spark, mislabelled_dir)
        .join(documents, "doc_id")
        .filter("held_out")
    )
    assert language_df.agg(F.expr("avg(int(lang_pred = lang))")).first()[0] >= 0.95
