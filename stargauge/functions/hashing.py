"""Repeatable randomness. Every value follows from a row's keys, so a retried task agrees."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.numeric import sum_columns

UNIFORM_STEPS = 1 << 53
MAX_POISSON_DRAW = 12


def pair_digest(seed: int) -> Column:
    """The hex MD5 of ``seed:user_id:item_id``, which any other tool can reproduce."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), "user_id", "item_id"))


def pair_hash_int(seed: int, hex_digits: int) -> Column:
    """The leading digits of :func:`pair_digest` as a number."""
    return F.conv(F.substring(pair_digest(seed), 1, hex_digits), 16, 10).cast("long")


def uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that is evenly distributed over different keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(UNIFORM_STEPS)) / UNIFORM_STEPS


def poisson_weight(quantile: Column) -> Column:
    """The draw from a Poisson distribution of mean one that lies at a uniform ``quantile``."""
    cumulative = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(MAX_POISSON_DRAW)
    )
    return sum_columns((quantile >= step).cast("int") for step in cumulative)
