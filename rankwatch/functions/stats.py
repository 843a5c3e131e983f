"""Distribution tail probabilities for drift tests.

They run as vectorised pandas UDFs over the per-column result rows of a test (a handful of
rows, after all the heavy counting happened in Spark aggregations), because Spark SQL has no
incomplete-gamma or Kolmogorov distribution functions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def kolmogorov_sf(lam: float) -> float:
    """P(K > lam) for the Kolmogorov distribution: 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lam^2).

    For small lam the alternating series converges slowly, so the equivalent Jacobi theta form
    1 - sqrt(2 pi) / lam * sum exp(-(2k-1)^2 pi^2 / (8 lam^2)) is used there.
    """
    if lam is None or math.isnan(lam):
        return float("nan")
    if lam <= 0:
        return 1.0
    if lam < 1.0:
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * lam * lam)) for k in range(1, 50))
        p = 1.0 - math.sqrt(2 * math.pi) / lam * s
    else:
        p = 2.0 * sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam) for k in range(1, 101))
    return min(1.0, max(0.0, p))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series below a + 1, continued fraction above)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1.0 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    if stat is None or dof is None or math.isnan(stat) or math.isnan(dof):
        return float("nan")
    if dof <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, stat / 2.0)


def normal_two_sided(z: float) -> float:
    """Two-sided tail probability of a standard normal statistic."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _vectorise(fn, *cols: pd.Series) -> pd.Series:
    values = [fn(*(None if pd.isna(v) else float(v) for v in row)) for row in zip(*cols)]
    out = pd.Series(values, dtype="float64")
    return out.where(~np.isnan(out), None)


@pandas_udf(DoubleType())
def kolmogorov_sf_udf(lam: pd.Series) -> pd.Series:
    return _vectorise(kolmogorov_sf, lam)


@pandas_udf(DoubleType())
def chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorise(chi2_sf, stat, dof)


@pandas_udf(DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _vectorise(normal_two_sided, z)
