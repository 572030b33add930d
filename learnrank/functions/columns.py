"""Column expressions shared by the operators. All of them stay inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between module code and presentation code in a scope key.
SCOPE_SEPARATOR = "_"


def scope_key(module: str | Column = "code_module",
              presentation: str | Column = "code_presentation") -> Column:
    """``module_presentation``; a null code gives a null key (``concat`` propagates nulls)."""
    m = F.col(module) if isinstance(module, str) else module
    p = F.col(presentation) if isinstance(presentation, str) else presentation
    return F.concat(m, F.lit(SCOPE_SEPARATOR), p)


def inverse_log2_rank(rank: str | Column = "rank") -> Column:
    """Discount ``1 / log2(rank + 1)`` of a one-based rank."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.lit(1.0) / F.log2(r.cast("double") + F.lit(1.0))


def ideal_dcg(n: Column) -> Column:
    """Sum of ``1 / log2(r + 1)`` for r = 1..n; 0 when n < 1.

    Evaluated with a higher-order ``aggregate`` so no per-row Python runs. ``n`` is
    bounded by K, so the generated sequence is short.
    """
    return F.when(n < 1, F.lit(0.0)).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), n.cast("int")),
            F.lit(0.0),
            lambda acc, r: acc + F.lit(1.0) / F.log2(r.cast("double") + F.lit(1.0)),
        )
    )


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` or ``default`` when the divisor is 0 or null (ANSI-safe)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: sample Pearson correlation; null when n < 2 or a column is constant.

    Spark's ``corr`` raises on a zero variance under ANSI mode, so the ratio is
    built from sample covariance and standard deviations with ``try_divide``.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    xd, yd = xc.cast("double"), yc.cast("double")
    den = F.stddev_samp(xd) * F.stddev_samp(yd)
    return F.when(F.count(F.lit(1)) < 2, F.lit(None).cast("double")).otherwise(
        F.when(den == 0, F.lit(None).cast("double")).otherwise(
            F.try_divide(F.covar_samp(xd, yd), den)
        )
    )


def student_t_two_sided_p(t: Column, dof: int) -> Column:
    """Two-sided p-value of Student's t with an integer number of degrees of freedom.

    Uses the finite series for integer degrees of freedom (Abramowitz and Stegun
    26.7.3 and 26.7.4): with theta = atan(|t| / sqrt(dof)),
    A = sin(theta) * (1 + 1/2 cos^2 + 1*3/(2*4) cos^4 + ...) for even dof and
    A = 2/pi * (theta + sin(theta) * (cos + 2/3 cos^3 + ...)) for odd dof;
    the p-value is 1 - A. The number of terms is fixed by ``dof`` at plan time.
    """
    if dof < 1:
        raise ValueError("degrees of freedom must be at least 1")
    theta = F.atan(F.abs(t) / F.lit(math.sqrt(dof)))
    c, s = F.cos(theta), F.sin(theta)
    if dof % 2 == 0:
        total = F.lit(1.0)
        coef = 1.0
        for j in range(1, dof // 2):
            coef *= (2 * j - 1) / (2 * j)
            total = total + F.lit(coef) * F.pow(c, 2 * j)
        a = s * total
    elif dof == 1:
        a = F.lit(2.0 / math.pi) * theta
    else:
        total = c
        coef = 1.0
        for j in range(1, (dof - 1) // 2):
            coef *= (2 * j) / (2 * j + 1)
            total = total + F.lit(coef) * F.pow(c, 2 * j + 1)
        a = F.lit(2.0 / math.pi) * (theta + s * total)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - a))
