"""The signal model the dashboard uses, and every job that scores with it.

The model is the soft-voting ensemble trained on the one-day return,
20-row moving average and volatility, labelled by the five-way rule on the
trailing 3-month return. It is saved as one bundle (scaling, classifier,
class list) and loaded by the scoring jobs, which score every request, or
the whole curated history, in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.columns import date_text
from tickerforge.models.ensemble import EnsembleModel, fit_ensemble
from tickerforge.models.labels import encode, fit_label_codes
from tickerforge.models.scaling import fit_scaling
from tickerforge.operators.returns import SIGNAL_FEATURES
from tickerforge.plans.dashboard import (
    basket_movement,
    index_close_series,
    signal_features,
    ticker_signal_features,
)
from tickerforge.plans.panel import securities_lookup, trailing_returns_table
from tickerforge.session import materialize, run_path, session_artifact

SCALED_SIGNAL_FEATURES = [f"{f}_scaled" for f in SIGNAL_FEATURES]


def signal_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, date) rows with signal features and a non-null 3-month return."""
    feats = ticker_signal_features(spark, data_dir)
    rets = trailing_returns_table(spark, data_dir).where(F.col("ret_3m").isNotNull())
    return feats.join(rets.select("ticker", "date", "label"), ["ticker", "date"])


def fit_signal_model(rows: DataFrame, classes: list[str]) -> EnsembleModel:
    """Fit scaling and ensemble on ``rows``, which have the labels ``classes``."""
    scaling = fit_scaling(rows, SIGNAL_FEATURES)
    data = scaling.transform(rows).withColumn("label_encoded", encode(classes))
    return fit_ensemble(data, SCALED_SIGNAL_FEATURES, "label_encoded", classes, scaling=scaling)


def train_signal_model(spark: SparkSession, data_dir: str, path: str) -> EnsembleModel:
    """Fit and save the signal bundle at ``path``."""
    rows = materialize(signal_training_rows(spark, data_dir), run_path(spark, "signal-rows"))
    model = fit_signal_model(rows, fit_label_codes(rows))
    model.save(spark, path)
    return model


def signal_model_path(spark: SparkSession, data_dir: str) -> str:
    """Location of the saved signal bundle, trained once per application."""
    return session_artifact(spark, "signal_model", data_dir,
                            lambda path: train_signal_model(spark, data_dir, path))


def load_signal_model(spark: SparkSession, data_dir: str,
                      model_dir: str | None = None) -> EnsembleModel:
    """The bundle saved at ``model_dir``, or else one trained on ``data_dir``."""
    return EnsembleModel.load(spark, model_dir or signal_model_path(spark, data_dir))


def signal_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the signal bundle; returns its saved scaling."""
    return load_signal_model(spark, data_dir).scaling.table(spark)


def score_signals(model: EnsembleModel, rows: DataFrame) -> DataFrame:
    """Standardise with the bundle's scaling, vote, decode to ``signal``."""
    return model.predict(rows, label_col="signal")


def request_signals(model: EnsembleModel, features: DataFrame) -> DataFrame:
    """(request_id, ticker, date text, signal) from request signal features."""
    scored = score_signals(model, features)
    return scored.select("request_id", "ticker", date_text("date").alias("date"), "signal")


def signal_generation(spark: SparkSession, data_dir: str,
                      model_dir: str | None = None) -> DataFrame:
    """One signal per member ticker and day of every signals request.

    ``model_dir`` names a saved signal bundle; nothing is trained then.

    A member with too little history, an unknown ticker or an invalid range
    simply has no feature rows, so it yields nothing and stops nothing.
    """
    return request_signals(load_signal_model(spark, data_dir, model_dir),
                           signal_features(spark, data_dir))


def signal_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's signals per ticker as date-ordered (date, signal) records.

    A (request, ticker) group holds at most one record per trading day of the
    request's range, so it is bounded by the calendar.
    """
    signals = signal_generation(spark, data_dir)
    grouped = signals.groupBy("request_id", "ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "signal"))).alias("records"))
    return grouped.select("request_id", "ticker", F.size("records").cast("long").alias("n_signals"),
                          "records")


def request_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of each label per signals request."""
    return (signal_generation(spark, data_dir).groupBy("request_id", "signal")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def batch_scoring(spark: SparkSession, data_dir: str, out_path: str | None = None,
                  model_dir: str | None = None) -> DataFrame:
    """Score every ticker and day of the curated history; written as a table."""
    model = load_signal_model(spark, data_dir, model_dir)
    scored = score_signals(model, ticker_signal_features(spark, data_dir)).select(
        "ticker", "date", "signal")
    out_path = out_path or run_path(spark, "batch_signals")
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def dashboard_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    model_dir: str | None = None) -> DataFrame:
    """Answer the whole request log: index charts, basket sums and signals,
    each written to its own output. Returns one row per output."""
    out_dir = out_dir or run_path(spark, "dashboard")
    outputs = {"index": index_close_series(spark, data_dir),
               "basket": basket_movement(spark, data_dir),
               "signals": signal_generation(spark, data_dir, model_dir)}
    rows = []
    for form, df in outputs.items():
        path = f"{out_dir}/{form}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        rows.append((form, path, written.count(), written.select("request_id").distinct().count()))
    return spark.createDataFrame(rows, "form string, path string, n_rows bigint, n_requests bigint")


def changes_of(scored: DataFrame) -> DataFrame:
    """Rows of (ticker, date, signal) whose signal differs from the ticker's
    previous scored day, with that previous signal. The window is per ticker,
    so each partition holds one ticker's history."""
    from pyspark.sql import Window

    w = Window.partitionBy("ticker").orderBy("date")
    prev = scored.withColumn("previous_signal", F.lag("signal").over(w))
    return prev.where(F.col("previous_signal").isNotNull()
                      & (F.col("previous_signal") != F.col("signal"))).select(
        "ticker", "date", "previous_signal", "signal")


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a ticker's batch-scored signal differs from its previous
    scored day, with both signals: the events a dashboard alerts on."""
    return changes_of(batch_scoring(spark, data_dir))


def mix_by_sector(scored: DataFrame, lookup: DataFrame, labels: list[str]) -> DataFrame:
    """Share of every label among the scored tickers of each sector and day.

    One aggregate counts all labels, so labels that nobody received appear
    too. Tickers without a sector are left out.
    """
    placed = scored.join(lookup.where(F.col("sector").isNotNull()), "ticker")
    counted = placed.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.array(*[F.struct(F.lit(x).alias("signal"), F.count_if(F.col("signal") == x).alias("n_signals"))
                  for x in labels]).alias("mix"))
    return counted.select("sector", "date", "n_scored", F.inline("mix")).select(
        "sector", "date", "signal", "n_scored", "n_signals",
        (F.col("n_signals") / F.col("n_scored")).alias("share"))


def sector_signal_mix(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How the model's signals spread over each sector, day by day."""
    labels = load_signal_model(spark, data_dir, model_dir).classes
    return mix_by_sector(batch_scoring(spark, data_dir, model_dir=model_dir),
                         securities_lookup(spark, data_dir), labels)
