"""Chi-square distribution functions, used for stopping criteria and outlier thresholds."""

import math


def cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    if value <= 0:
        return 0.0
    half = value / 2
    powers = (dof / 2 + i for i in range(100 + 2 * math.ceil(half)))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def quantile(probability: float, dof: int) -> float:
    """Return the inverse of :func:`cdf` at ``probability``, computed by bisection."""
    if not 0 < probability < 1:
        raise ValueError(
            f"a chance must lie strictly between 0 and 1, not at {probability}"
        )
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid, dof) < probability else (low, mid)
    return high
