"""Statistics as Catalyst expressions.

Correlations are finished from additive moments (count, sums, sums of squares and cross products) so
that callers can pre-aggregate before a join and merge partial results in any order. Guards follow the
screening rules: a side that does not vary gives no correlation, and the p-value of the t-test is the
regularized incomplete beta function, evaluated by a class that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson_from_moments(n, sx, sy, sxx, syy, sxy, x_varies: Column, y_varies: Column) -> Column:
    """Pearson r from raw moments; NULL unless both sides vary. Clamped to [-1, 1]."""
    n = F.col(n) if isinstance(n, str) else n
    sx, sy, sxx, syy, sxy = (F.col(c) if isinstance(c, str) else c for c in (sx, sy, sxx, syy, sxy))
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    denom = F.sqrt(vx * vy)
    r = F.try_divide(cov, denom)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when(x_varies & y_varies & (denom > 0), clamped)


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation r over n independent pairs: I(1 - r^2; (n - 2) / 2, 1 / 2).

    0 when |r| = 1, NULL when r is NULL or n < 3.
    """
    x = (F.lit(1.0) - r * r).cast("double")
    a = ((n - F.lit(2)) / F.lit(2.0)).cast("double")
    beta = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), x, a, F.lit(0.5)
    ).cast("double")
    return F.when(r.isNull() | (n < 3), F.lit(None).cast("double")).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(beta)


def regression_metric_aggs(actual: str = "occupancy_rate", predicted: str = "prediction", suffix: str = "") -> list[Column]:
    """MAE, RMSE and R^2 of one group of predictions, as aggregate expressions.

    R^2 is 1 - SSE / SST about the group's own mean and may be negative; for a constant target it is 1
    when every error is 0, else 0; NULL with fewer than two rows.
    """
    y = F.col(actual)
    e = F.col(predicted) - y
    n = F.count(e)
    sse = F.sum(e * e)
    sst = F.var_pop(F.when(e.isNotNull(), y)) * n
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    return [
        F.avg(F.abs(e)).alias(f"MAE{suffix}"),
        F.sqrt(F.avg(e * e)).alias(f"RMSE{suffix}"),
        r2.alias(f"R2{suffix}"),
    ]
