"""The F-distribution tail and Welch's ANOVA against known values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from swaplens.functions.stats import f_survival, regularized_beta, welch_anova


def test_regularized_beta_known_values():
    assert regularized_beta(1, 1, 0.3) == pytest.approx(0.3)
    assert regularized_beta(2, 3, 0.4) == pytest.approx(0.5248, abs=1e-4)
    assert regularized_beta(0.5, 0.5, 0.5) == pytest.approx(0.5)


def test_f_survival_known_values():
    # Critical values of the F distribution at 5%.
    assert f_survival(4.964603, 1, 10) == pytest.approx(0.05, abs=1e-5)
    assert f_survival(3.354131, 2, 27) == pytest.approx(0.05, abs=1e-5)


def test_welch_anova_detects_shift_and_not_noise():
    rng = np.random.default_rng(0)

    def stats(x):
        return len(x), float(np.mean(x)), float(np.var(x, ddof=1))

    same = [stats(rng.normal(0, s, 300)) for s in (1, 2, 3)]
    shifted = [stats(rng.normal(m, 1, 300)) for m in (0, 0.5, 1)]
    assert welch_anova(same)[3] > 0.01
    assert welch_anova(shifted)[3] < 1e-6
    assert math.isnan(welch_anova([(5, 1.0, 1.0)])[3])
