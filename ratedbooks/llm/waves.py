"""Split a large shuffle into sequential waves, so only one wave's shuffle files are on disk at a time."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from ratedbooks.sources.scratch import materialize_result


@dataclass(frozen=True)
class Wave:
    """One of ``count`` equal partitions of a hashed key space."""

    number: int = 0
    count: int = 1

    def has(self, keys: Column | np.ndarray) -> Column | np.ndarray:
        """Return a mask of the signed keys that belong to this wave."""
        return (keys % self.count + self.count) % self.count == self.number


@dataclass(frozen=True)
class WaveRunner:
    """Runs a step in enough waves that each shuffles about ``room`` bytes."""

    spark: SparkSession
    room: float

    def run(self, shuffle_bytes: float, step: Callable[[Wave], DataFrame]) -> DataFrame:
        """Materialize ``step`` per wave and union the results; ``shuffle_bytes`` is the total size."""
        n_waves = max(1, math.ceil(shuffle_bytes / self.room))
        wave_fns = (partial(step, Wave(index, n_waves)) for index in range(n_waves))
        return reduce(
            DataFrame.union, [materialize_result(self.spark, fn) for fn in wave_fns]
        )
