"""Principal component analysis to extract the dominant common factor of many return series."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.models.arrays import sum_over_batches
from tickerloom.operators.similarity import as_matrix


def _augmented_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the dates-by-dates Gram matrix, with the vectors' sum and count as its last row."""
    matrix = np.column_stack([as_matrix(batch["vector"]), np.ones(len(batch))])
    return matrix.T @ matrix


def compute_first_principal_component(vectors: DataFrame) -> DataFrame:
    """Return the first principal component's per-ticker `loading` and its `variance_share`.

    The ticker correlation matrix is never materialized. It has the same nonzero eigenvalues as the
    fixed-size dates-by-dates Gram matrix, and projecting each vector onto that matrix's leading
    eigenvector gives the loading. The loadings have unit norm and a positive sum.
    """
    totals = sum_over_batches(vectors.select("vector"), _augmented_gram_matrix)
    if not totals.size:
        return vectors.selectExpr("ticker", "0D AS loading", "0D AS variance_share")
    totals = totals.reshape(math.isqrt(totals.size), -1)
    gram = totals[:-1, :-1]
    vector_sum = totals[-1, :-1]
    n_tickers = totals[-1, -1]
    eigvals, eigvecs = np.linalg.eigh(gram)
    weights = eigvecs[:, -1] * math.copysign(
        eigvals[-1] ** -0.5, vector_sum @ eigvecs[:, -1]
    )
    products = F.zip_with("vector", F.lit(weights), lambda x, weight: x * weight)
    return vectors.select(
        "ticker",
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("loading"),
        F.lit(float(eigvals[-1] / n_tickers)).alias("variance_share"),
    )
