"""Sums over labelled points, dense or sparse, for weights that are sent to the tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rows:
    """Points of a batch, dense or sparse, times weights and the other way round."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        flat = batch.column("features" if "features" in batch.schema.names else "values").flatten().to_numpy(zero_copy_only=False)
        self.n, self.width, self.at = batch.num_rows, width, None
        if "features" in batch.schema.names:
            self.x = flat.reshape(self.n, width)
        else:
            self.x, self.at = flat, batch.column("indices").flatten().to_numpy(zero_copy_only=False)
            self.row = np.repeat(np.arange(self.n), pc.list_value_length(batch.column("indices")).to_numpy(zero_copy_only=False))

    def times(self, weights: np.ndarray) -> np.ndarray:
        if self.at is None:
            return self.x @ weights.T
        return np.stack([np.bincount(self.row, self.x * w[self.at], self.n) for w in weights], 1)

    def sums(self, factors: np.ndarray, squared: bool = False) -> np.ndarray:
        """For each column of ``factors``, the sum of all rows times their factor."""
        x = self.x * self.x if squared else self.x
        if self.at is None:
            return factors.T @ x
        return np.stack([np.bincount(self.at, x * f[self.row], self.width) for f in factors.T])


def sum_over_points(points: DataFrame, size: int, width: int, weights: np.ndarray,
                    measure: Callable) -> np.ndarray:
    """Add up what ``measure(batch, rows, weights)`` finds in all batches, a vector of ``size``."""
    shipped = points.sparkSession.sparkContext.broadcast(weights)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch, Rows(batch, width), shipped.value)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["at", "value"])

    result = np.zeros(size)
    sums = points.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    result[sums["at"].to_numpy()] = sums["value"].to_numpy()
    shipped.unpersist()
    return result
