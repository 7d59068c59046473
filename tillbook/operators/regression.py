"""Least-squares line and Pearson correlation as one aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_fit(x: str, y: str) -> dict[str, Column]:
    """Aggregate columns for ``y = intercept + slope * x`` and ``corr(x, y)``.

    Returns ``{"n", "correlation", "slope", "intercept"}``. The three
    statistics are null with fewer than two points or when ``x`` or ``y`` does
    not vary; variation is tested exactly (``min == max``) rather than through a
    floating variance. Spark's population moments merge exactly across
    partitions, so the fit is computed with partial aggregation.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.count(F.when(xc.isNotNull() & yc.isNotNull(), F.lit(1)))
    paired_x = F.when(yc.isNotNull(), xc)
    paired_y = F.when(xc.isNotNull(), yc)
    varies = (n >= 2) & (F.min(paired_x) < F.max(paired_x)) & (F.min(paired_y) < F.max(paired_y))
    cov = F.covar_pop(xc, yc)
    var_x, var_y = F.var_pop(paired_x), F.var_pop(paired_y)
    slope = F.try_divide(cov, var_x)
    corr = F.try_divide(cov, F.sqrt(var_x * var_y))
    intercept = F.avg(paired_y) - slope * F.avg(paired_x)
    return {
        "n": n,
        "correlation": F.when(varies, F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))),
        "slope": F.when(varies, slope),
        "intercept": F.when(varies, intercept),
    }
