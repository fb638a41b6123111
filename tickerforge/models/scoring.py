"""Class probabilities as a column, computed by a function over NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.session import ship_package


def with_probabilities(df: DataFrame, features: list[str], out: str,
                       score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Append ``out``, an array of doubles per row.

    ``score`` gets a matrix of feature values, in which a null is NaN, and
    returns one row of probabilities for each. Values go to Python and back as
    Arrow buffers, without an object per row.
    """
    ship_package(df.sparkSession)

    def run(*columns):
        x = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])
        p = np.ascontiguousarray(score(x), dtype=float)
        ends = np.arange(0, p.size + 1, p.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(p.ravel()))

    run.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    return df.withColumn(out, F.arrow_udf(run, "array<double>")(*[F.col(f) for f in features]))
