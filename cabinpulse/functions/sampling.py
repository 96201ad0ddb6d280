"""Deterministic key-based splits and resampling, independent of partitioning and row order."""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cabinpulse.functions.text import quoted

SPLIT_SEED = 10
SPLIT_BUCKETS = 10_000
TRAIN_FRACTION = 0.7
_POISSON_QUANTILES = 4096


def split_bucket(key: str, seed: int = SPLIT_SEED) -> Column:
    """Hash the key uniformly into ``[0, SPLIT_BUCKETS)``. MD5 lets any engine reproduce it."""
    digest_sql = f"md5(concat('{seed:d}:', string({quoted(key)})))"
    return expr(f"bigint(conv(substr({digest_sql}, 1, 8), 16, 10)) % {SPLIT_BUCKETS}")


def in_training(
    key: str, share: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return true for rows in the training set and false for rows in the test set."""
    return split_bucket(key, seed) < round(share * SPLIT_BUCKETS)


def bootstrap_weights(key: str, resample_ids: Iterable[int]) -> Column:
    """Return one Poisson(1) bootstrap weight per resample, derived from the key's hash.

    This approximates sampling with replacement, which would require collecting all rows. Each
    weight comes from a lookup table of evenly spaced Poisson quantiles.
    """
    cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(10)))
    probabilities = ((i + 0.5) / _POISSON_QUANTILES for i in range(_POISSON_QUANTILES))
    quantiles_sql = (
        f"from_json('{[bisect(cdf, p) for p in probabilities]}', 'array<tinyint>')"
    )
    index_sql = f"int(pmod(xxhash64(resample, {quoted(key)}), {_POISSON_QUANTILES}))"
    ids_sql = ", ".join(map(str, resample_ids))
    return expr(
        f"transform(array({ids_sql}), resample -> {quantiles_sql}[{index_sql}])"
    )
