"""Tests comparing histogram-based boosted trees with Spark ML on synthetic data."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tests.support import assert_same_rows, make_df, values
from tickerloom.models import boosting, trees
from tickerloom.settings import TASK_ROWS
from tickerloom.sources.tables import read_table

FEATURES = ["a", "b", "c"]


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(2)
    a, b, c = rng.integers(0, 6, (3, 2_000)).astype(float)
    label = (a > 2) * b + np.sin(c) + rng.normal(0, 0.3, len(a))
    schema = "id bigint, a double, b double, c double, label double"
    return make_df(spark, schema, list(zip(range(len(a)), a, b, c, label))).repartition(
        3
    )


def test_predictions_match_spark_ml_with_same_bins(rows):
    train_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    expected = GBTRegressor(maxDepth=3, maxIter=3, stepSize=0.3, minInstancesPerNode=50)
    expected = values(expected.fit(train_df).transform(train_df), "prediction", "id")
    _, deep_ensemble = trees.fit_boosted_trees(rows, FEATURES, "label", [1, 3], 3, 0.3)
    actual = trees.BoostedTrees.of(deep_ensemble, len(FEATURES)).transform(train_df)
    assert values(actual, "prediction", "id") == pytest.approx(expected)


def test_scans_are_shared_across_depths_and_count_every_row(rows, monkeypatch):
    original_scan, row_counts = trees._scan, []

    def scan_spy(blocks, ensembles):
        histograms = np.array(list(original_scan(blocks, ensembles)))
        row_counts.append(histograms[:, 0, 0].sum() / len(ensembles))
        return histograms

    monkeypatch.setattr(trees, "_scan", scan_spy)
    trees.fit_boosted_trees(rows, FEATURES, "label", [1, 2], 2, 0.3)
    assert row_counts == [2_000] * 4


def test_features_are_independent_of_partition_count(spark, awkward_dir, configure):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("price_history", "model_scores")
    ]
    expected = boosting.build_feature_table(*tables).toArrow()
    configure(TASK_ROWS.key, tables[0].count() // 12)
    assert_same_rows(boosting.build_feature_table(*tables), expected)
