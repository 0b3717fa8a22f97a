"""What a feature pays across tickers with the others held fixed (Fama and MacBeth, 1973).

Each date has a least-squares fit of its own, which needs only that date's means and covariances.
So the panel is aggregated once, and the small systems are solved by expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats

# Features this close to being constant or collinear differ from that only by rounding error.
_TOLERANCE = 1e-12


def fit_daily_regressions(
    panel: DataFrame, features: Sequence[str], min_rows: int
) -> DataFrame:
    """The `intercept` and each feature's coefficient for `fwd_ret_1d`, on each date that has them.

    Only complete rows count. Dates with fewer than `min_rows`, or no unique fit, are left out.
    """
    names = [*features, "fwd_ret_1d"]
    size = len(features)
    cells = [(i, j) for i in range(size) for j in range(size + 1)]
    varies = [
        f"max({name}) - min({name}) > {_TOLERANCE} * abs(avg({name}))"
        for name in features
    ]
    system = (
        panel.dropna(subset=names)
        .groupBy("trade_date")
        .agg(
            F.expr(" AND ".join([f"count(*) >= {min_rows}", *varies])).alias(
                "is_usable"
            ),
            *(F.avg(name).alias(f"mean{i}") for i, name in enumerate(names)),
            *(F.var_pop(name).alias(f"variance{i}") for i, name in enumerate(features)),
            *(F.covar_pop(names[i], names[j]).alias(f"a{i}_{j}") for i, j in cells),
        )
        .filter("is_usable")
    )
    # Gauss-Jordan elimination. A pivot is the variance that the earlier features leave unexplained.
    for p in range(size):
        pivot = f"IF(a{p}_{p} > {_TOLERANCE} * variance{p}, a{p}_{p}, NULL)"
        system = system.withColumns(
            {f"a{p}_{j}": F.expr(f"a{p}_{j} / {pivot}") for j in range(p + 1, size + 1)}
        ).withColumns(
            {
                f"a{i}_{j}": F.expr(f"a{i}_{j} - a{i}_{p} * a{p}_{j}")
                for i, j in cells
                if i != p and j > p
            }
        )
    explained = " + ".join(f"a{i}_{size} * mean{i}" for i in range(size))
    slopes = (f"a{i}_{size} AS {name}" for i, name in enumerate(features))
    fit = ", ".join([f"mean{size} - ({explained}) AS intercept", *slopes])
    # A filter would be pushed through the steps above, and repeat each of them many times.
    unique = f"filter(array(struct({fit})), fit -> fit.intercept IS NOT NULL)"
    return system.selectExpr("trade_date", f"inline({unique})")


def estimate_feature_premia(
    panel: DataFrame, features: Sequence[str], min_rows: int
) -> DataFrame:
    """For each `term` of the `daily_fits`: `n_days`, `mean_coef` and that mean's `t_stat`."""
    summaries = (
        F.struct(
            F.lit(term).alias("term"),
            F.count(term).alias("n_days"),
            F.avg(term).alias("mean_coef"),
            F.try_divide(
                F.sqrt(F.count("*")) * F.avg(term), stats.stable_stddev(term)
            ).alias("t_stat"),
        )
        for term in ["intercept", *features]
    )
    fits = fit_daily_regressions(panel, features, min_rows)
    return fits.agg(F.array(*summaries).alias("terms")).select(F.inline("terms"))
