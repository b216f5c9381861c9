"""How far a classifier's accuracy can be trusted.

Plain arithmetic on a confusion matrix that Spark has counted: the exact
interval of the accuracy, the test against always naming the largest class,
and McNemar's test of whether errors lean one way.
"""

from __future__ import annotations

import math

import numpy as np


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X >= k) for X successes in n trials of probability p.

    Terms are summed away from the mean, where they shrink, until they
    cannot matter; their number grows with the square root of n.
    """
    if k <= 0 or k > n:
        return float(k <= 0)
    if p <= 0 or p >= 1:
        return float(p >= 1)
    if k <= n * p:
        return 1 - binomial_tail(n - k + 1, n, 1 - p)
    first = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    last = min(n, k + 100 + int(12 * math.sqrt(n * p * (1 - p))))
    i = np.arange(k, last)
    growth = np.log((n - i) / (i + 1)) + math.log(p) - math.log1p(-p)
    return float(np.exp(first + np.concatenate(([0.0], np.cumsum(growth)))).sum())


def _probability_with_tail(k: int, n: int, tail: float) -> float:
    """The success probability at which P(X >= k) equals `tail`, by bisection."""
    low, high = 0.0, 1.0
    for _ in range(60):
        p = (low + high) / 2
        low, high = (p, high) if binomial_tail(k, n, p) < tail else (low, p)
    return (low + high) / 2


def exact_interval(right: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Clopper-Pearson interval of a share of `right` in n."""
    outside = (1 - level) / 2
    return _probability_with_tail(right, n, outside), _probability_with_tail(right + 1, n, 1 - outside)


def chi_squared_tail(x: float, freedom: int) -> float:
    """P(a chi-squared variable > x), built up two degrees of freedom at a time."""
    half = x / 2
    done, tail = (1, math.erfc(math.sqrt(half))) if freedom % 2 else (2, math.exp(-half))
    while done < freedom:
        tail += half ** (done / 2) * math.exp(-half) / math.gamma(done / 2 + 1)
        done += 2
    return tail


def mcnemar(matrix: list[list[int]], corrected: bool = False) -> float | None:
    """Probability of errors at least as lopsided between classes, if neither direction were likelier.

    None if a pair of classes is never confused. `corrected` takes one off
    each unequal pair's difference, as is usual for two classes.
    """
    total, pairs = 0.0, 0
    for i in range(len(matrix)):
        for j in range(i + 1, len(matrix)):
            both = matrix[i][j] + matrix[j][i]
            if not both:
                return None
            difference = abs(matrix[i][j] - matrix[j][i])
            total += (difference - (corrected and difference > 0)) ** 2 / both
            pairs += 1
    return chi_squared_tail(total, pairs)


def accuracy_tests(matrix: list[list[int]], corrected: bool = False) -> tuple:
    """(n, accuracy, ci_low, ci_high, no_information_rate, p_accuracy, mcnemar_p) of [actual][predicted] counts."""
    n = sum(map(sum, matrix))
    if not n:
        return (0, *[None] * 6)
    right = sum(row[i] for i, row in enumerate(matrix))
    largest = max(map(sum, matrix)) / n
    return (n, right / n, *exact_interval(right, n), largest, binomial_tail(right, n, largest), mcnemar(matrix, corrected))
