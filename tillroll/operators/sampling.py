"""Reproducible row sampling, overall or with a fraction per stratum.

Each row is kept when a uniform number hashed from the seed and the row's
identity falls below its stratum's fraction. That is an independent Bernoulli
draw per row, so every stratum is sampled on its own at its own rate, and the
draw does not depend on partitioning or on which task re-runs after a
failure. Repeated identical rows have different identities (for example their
position in the file) and are decided separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import uniform_unit


def bernoulli_sample(
    df: DataFrame,
    fraction: float | Mapping[object, float],
    seed: int,
    identity: Sequence[str],
    stratum: str | None = None,
    default_fraction: float = 0.0,
) -> DataFrame:
    """Rows of ``df`` kept with probability ``fraction`` (or ``fraction[stratum value]``).

    ``identity`` names columns that tell every row apart, such as a file name
    and a row index. A mapping of fractions needs ``stratum``; strata missing
    from it use ``default_fraction``, and the null stratum is looked up under
    the key ``None``.
    """
    u = uniform_unit(seed, *[F.col(c) for c in identity])
    if isinstance(fraction, Mapping):
        if stratum is None:
            raise ValueError("a mapping of fractions needs a stratum column")
        p: Column = F.lit(default_fraction)
        for value, frac in fraction.items():
            match = F.col(stratum).isNull() if value is None else F.col(stratum) == F.lit(value)
            p = F.when(match, F.lit(float(frac))).otherwise(p)
    else:
        p = F.lit(float(fraction))
    return df.where(u < p)
