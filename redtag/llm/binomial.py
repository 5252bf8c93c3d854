"""Exact binomial confidence bounds as Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTIONS = 32


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)``, using Stirling's series (accurate to twelve digits) when ``n!`` would overflow a long."""
    x = n.cast("double")
    series = (
        (x + 0.5) * F.log(x)
        - x
        + math.log(math.tau) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(series)


def _binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials. Requires ``p >= k / n``.

    Terms then decrease from ``k`` downwards; those beyond ten standard deviations are negligible in double precision.
    """
    log_binom_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_binom_coeff + k * F.log(p) + (n - k) * F.log1p(-p))
    counts = F.sequence(
        F.greatest(F.lit(0), k - F.ceil(10 * F.sqrt(k)) - 40), k.cast("long")
    )
    return pmf_at_k * F.aggregate(
        counts, F.lit(0.0), lambda acc, i: 1 + acc * i * (1 - p) / (n - i + 1) / p
    )


def clopper_pearson_upper_bound(k: Column, n: Column, alpha: float) -> Column:
    """Return the one-sided ``1 - alpha`` Clopper-Pearson upper bound for ``k`` successes in ``n`` trials."""

    def make_interval(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def bisect_interval(bounds: Column, _: Column) -> Column:
        mid = (bounds.low + bounds.high) / 2
        is_below_bound = _binomial_cdf(k, n, mid) > alpha
        return F.when(is_below_bound, make_interval(mid, bounds.high)).otherwise(
            make_interval(bounds.low, mid)
        )

    interval = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTIONS)),
        make_interval(k / n, F.lit(1.0)),
        bisect_interval,
    )
    return F.when(k < n, interval.high).otherwise(1.0)
