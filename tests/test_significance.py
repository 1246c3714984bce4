"""Paired tests, the class prior by EM and bootstrap errors against plain Python on small rows."""

import math
import random

import numpy as np
import pytest
from quillmark.operators.significance import mcnemar_from_counts


@pytest.mark.parametrize("b, c", [(0, 0), (3, 3), (1, 9), (12, 12), (20, 4)])
def test_few_discordant_pairs_use_the_binomial_test(b, c):
    m, low = b + c, min(b, c)
    tail = 2 * sum(math.comb(m, k) for k in range(low + 1)) / 2 ** m
    assert mcnemar_from_counts(b, c) == (True, low, pytest.approx(min(1.0, tail)))


def test_many_discordant_pairs_use_the_corrected_statistic():
    exact, statistic, p = mcnemar_from_counts(40, 20)
    assert not exact and statistic == pytest.approx(19 ** 2 / 60)
    # 3.841 is the 5% point of the chi-square distribution with one degree of freedom
    assert (p < 0.05) == (statistic > 3.841)
    assert mcnemar_from_counts(20, 40) == (exact, statistic, p)
