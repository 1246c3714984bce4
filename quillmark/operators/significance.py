"""Significance tests that need only a few aggregated counts."""

from __future__ import annotations

import math

EXACT_BELOW = 25


def binomial_cdf_half(k: int, m: int) -> float:
    """P(X <= k) for X ~ Binomial(m, 0.5)."""
    if k < 0:
        return 0.0
    total, term = 0.0, 1.0
    for i in range(0, min(k, m) + 1):
        if i > 0:
            term = term * (m - i + 1) / i
        total += term
    return total / (2.0 ** m)


def mcnemar_from_counts(n_b: int, n_c: int) -> tuple[bool, float, float]:
    """(exact, statistic, p_value) of McNemar's test from the two discordant counts.

    Exact two-sided binomial test below 25 discordant pairs, otherwise the
    continuity-corrected chi-square statistic with one degree of freedom.
    """
    m = n_b + n_c
    if m < EXACT_BELOW:
        stat = float(min(n_b, n_c))
        p = min(1.0, 2.0 * binomial_cdf_half(int(stat), m)) if m > 0 else 1.0
        return True, stat, p
    stat = (abs(n_b - n_c) - 1) ** 2 / m
    return False, float(stat), math.erfc(math.sqrt(stat / 2.0))
