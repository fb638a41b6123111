"""Soft-voting ensemble of boosted trees, a random forest and a multinomial
logistic regression, and the saved model bundle.

The bundle is one folder: the fitted scaling, the selected feature columns,
the class list and the three members. Every part is written with Spark's
writers, so the folder can live on any storage the cluster reads.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.models.boosting import BoostedTreesModel, BoostingParams, fit_boosted_trees
from tickerforge.models.forest import ForestModel, fit_random_forest
from tickerforge.models.labels import decode
from tickerforge.models.members import LogisticModel, fit_logistic_regression
from tickerforge.models.scaling import ScalingModel

MEMBER_COLUMNS = ["p_boost", "p_forest", "p_logistic"]


def padded(arr: Column, n: int) -> Column:
    """Probability array padded with zeros to ``n`` classes."""
    return F.concat(arr, F.array_repeat(F.lit(0.0), F.greatest(F.lit(n) - F.size(arr), F.lit(0))))


def soft_vote(df: DataFrame, members: list[str], n_classes: int) -> DataFrame:
    """Append ``mean_probability`` (element-wise mean of the members' arrays)
    and ``predicted`` (its argmax; ties go to the lowest class code)."""
    arrs = [padded(F.col(m), n_classes) for m in members]
    known = reduce(and_, [a.isNotNull() for a in arrs])
    # Spelled out per class, which Spark compiles; functions over arrays it interprets row by row.
    mean = F.when(known, F.array(*[reduce(add, [F.get(a, F.lit(k)) for a in arrs]) / float(len(members))
                                   for k in range(n_classes)]))
    return (df.withColumn("mean_probability", mean)
            .withColumn("predicted", (F.array_position("mean_probability",
                                                       F.array_max("mean_probability")) - 1)
                        .cast("int")))


@dataclass
class EnsembleModel:
    features: list[str]
    classes: list[str]
    boost: BoostedTreesModel
    forest: ForestModel
    logistic: LogisticModel
    scaling: ScalingModel | None = None

    @property
    def n_classes(self) -> int:
        return len(self.classes)

    def _inputs(self, df: DataFrame) -> DataFrame:
        missing = [f for f in self.features if f not in df.columns]
        if missing and self.scaling is not None:
            df = self.scaling.transform(df)
        return df

    def member_probabilities(self, df: DataFrame) -> DataFrame:
        df = self._inputs(df)
        df = self.boost.transform(df, "p_boost")
        df = self.forest.transform(df, "p_forest")
        df = self.logistic.transform(df, "p_logistic")
        return df.withColumns({m: padded(F.col(m), self.n_classes) for m in MEMBER_COLUMNS})

    def predict(self, df: DataFrame, label_col: str = "predicted_label") -> DataFrame:
        """Append member arrays, the mean, the predicted code and its label."""
        voted = soft_vote(self.member_probabilities(df), MEMBER_COLUMNS, self.n_classes)
        return voted.withColumn(label_col, decode(self.classes, "predicted"))

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"features": self.features, "classes": self.classes}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/meta")
        if self.scaling is not None:
            self.scaling.save(spark, f"{path}/scaling")
        self.boost.save(spark, f"{path}/boost")
        self.forest.save(spark, f"{path}/forest")
        self.logistic.save(spark, f"{path}/logistic")

    @staticmethod
    def load(spark: SparkSession, path: str) -> EnsembleModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        try:
            scaling = ScalingModel.load(spark, f"{path}/scaling")
        except Exception:
            scaling = None
        return EnsembleModel(meta["features"], meta["classes"],
                             BoostedTreesModel.load(spark, f"{path}/boost"),
                             ForestModel.load(spark, f"{path}/forest"),
                             LogisticModel.load(spark, f"{path}/logistic"), scaling)


@dataclass
class EnsembleParams:
    boosting: BoostingParams
    forest_trees: int = 50
    logistic_c: float = 1.0
    logistic_max_iter: int = 500
    seed: int = 42

    @staticmethod
    def default() -> EnsembleParams:
        return EnsembleParams(BoostingParams())


def fit_ensemble(df: DataFrame, features: list[str], label: str, classes: list[str],
                 params: EnsembleParams | None = None,
                 scaling: ScalingModel | None = None) -> EnsembleModel:
    """Fit the three members on the same rows (cached once for all fits)."""
    p = params or EnsembleParams.default()
    data = df.select(*features, F.col(label).cast("int").alias(label)).cache()
    boost = fit_boosted_trees(data, features, label, len(classes), p.boosting)
    forest = fit_random_forest(data, features, label, len(classes), trees=p.forest_trees, seed=p.seed)
    logistic = fit_logistic_regression(data, features, label, c=p.logistic_c,
                                       max_iter=p.logistic_max_iter)
    data.unpersist()
    return EnsembleModel(list(features), list(classes), boost, forest, logistic, scaling)
