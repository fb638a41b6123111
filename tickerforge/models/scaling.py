"""Standardisation fitted in one distributed aggregate.

The fit is a single ``agg`` of means and population standard deviations
(partial aggregation on every task, a handful of numbers at the end), so its
cost is one scan whatever the row count. The fitted model is a projection,
``(x - mean) / scale``, with the numbers inlined as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ScalingModel:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def transform(self, df: DataFrame, suffix: str = "_scaled",
                  features: list[str] | None = None) -> DataFrame:
        """Append ``<feature><suffix>`` columns; a null input gives null."""
        names = features or list(self.features)
        stats = dict(zip(self.features, zip(self.means, self.scales)))
        return df.withColumns({
            f"{f}{suffix}": (F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1]) for f in names})

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per feature: feature, position, mean, scale."""
        schema = T.StructType([
            T.StructField("feature", T.StringType()), T.StructField("position", T.IntegerType()),
            T.StructField("mean", T.DoubleType()), T.StructField("scale", T.DoubleType())])
        rows = [(f, i, float(m), float(s))
                for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ScalingModel:
        rows = sorted(spark.read.json(path).collect(), key=lambda r: r["position"])
        return ScalingModel(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                            tuple(r["scale"] for r in rows))


def fit_scaling(df: DataFrame, features: list[str]) -> ScalingModel:
    """Mean and population standard deviation of each feature; a zero
    deviation becomes scale 1 so a constant column scales to 0."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    means, scales = [], []
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(float(s) if s not in (None, 0.0) else 1.0)
    return ScalingModel(tuple(features), tuple(means), tuple(scales))
