"""Checks and groupings of vector columns shared by the vector operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows whose vector can be compared: not null or empty, all components finite, not all zero.

    Components become doubles.
    """
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.withColumn(vector, values).where(
        F.coalesce(sound, F.lit(False)) & F.exists(F.col(vector), lambda x: x != 0)
    )


def matrix(column) -> np.ndarray:
    """A pandas column of equally long vectors as a matrix."""
    return np.stack(column.to_numpy()).astype(np.float64)
