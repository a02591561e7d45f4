"""Small numeric helpers for tests of significance.

They run on the driver over a handful of sufficient statistics (one row per
segment) that Spark aggregated; no data rows pass through them.
"""

from __future__ import annotations

import math


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularized incomplete beta (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def f_survival(f: float, df1: float, df2: float) -> float:
    """P(F > f) for an F distribution with (df1, df2) degrees of freedom."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return regularized_beta(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def welch_anova(groups: list[tuple[int, float, float]]) -> tuple[float, float, float, float]:
    """Welch's one-way ANOVA from per-group (n, mean, sample variance).

    Returns (F, df1, df2, p_value); groups with fewer than two values or zero
    variance are left out.  NaN when fewer than two groups remain.
    """
    usable = [(n, m, v) for n, m, v in groups if n and n >= 2 and v and v > 0]
    k = len(usable)
    if k < 2:
        return (float("nan"),) * 4
    w = [n / v for n, _, v in usable]
    total_w = sum(w)
    grand = sum(wi * m for wi, (_, m, _) in zip(w, usable)) / total_w
    a = sum(wi * (m - grand) ** 2 for wi, (_, m, _) in zip(w, usable)) / (k - 1)
    lam = sum((1 - wi / total_w) ** 2 / (n - 1) for wi, (n, _, _) in zip(w, usable))
    b = 1 + 2 * (k - 2) / (k * k - 1) * lam
    f = a / b
    df1, df2 = k - 1.0, (k * k - 1) / (3 * lam)
    return f, df1, df2, f_survival(f, df1, df2)
