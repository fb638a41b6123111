"""Structured Streaming jobs over the price landing folder and the request log.

Price loads stream in as files; every micro-batch is merged into the stored
curated table (latest delivery per symbol and day wins, so a bar or a
correction arriving weeks late still updates its pair, and repeated copies
change nothing). Derived tables keep their rows partitioned by year; a
micro-batch recomputes, for each ticker whose bars changed, only the rows
from its earliest changed bar on (with a bounded look-back for context), and
rewrites only the years those rows fall in.

Each store records the micro-batch ids (epochs) it has applied, and the
stream keeps its offsets in its checkpoint folder, so a stopped and
restarted stream neither loses nor repeats a load. Requests stream in the
same way; the stream drops repeated request ids with its own checkpointed
deduplication state, so each request is answered once.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.models.ensemble import EnsembleModel
from tickerforge.operators.curation import PRICE_COLUMNS
from tickerforge.operators.returns import (
    SIGNAL_FEATURES,
    complete_signal_rows,
    rolling_signal_features,
    trailing_returns,
)
from tickerforge.plans.dashboard import basket_answers, signal_request_features
from tickerforge.plans.incremental import curated_store, merge_rows
from tickerforge.plans.panel import RETURN_COLUMNS
from tickerforge.plans.signals import request_signals
from tickerforge.sources.schemas import PRICES_SCHEMA, SIGNAL_REQUESTS_SCHEMA
from tickerforge.sources.tables import with_nan_as_null
from tickerforge.sources.versioned import VersionedTable

TRAILING_SCHEMA = ("ticker string, date date, close double, ret_3m double, ret_6m double, "
                   "ret_12m double, label string, year int")
FEATURE_SCHEMA = ("ticker string, date date, ret_1d double, moving_avg double, "
                  "volatility double, year int")
BASKET_SCHEMA = "request_id bigint, date date, n_members int, basket_close double, epoch bigint"
SIGNAL_SCHEMA = "request_id bigint, ticker string, date string, signal string, epoch bigint"
# Calendar years of history read before a ticker's first changed bar; a
# ticker whose context there is too short is recomputed from its full history.
CONTEXT_YEARS = 2


def trailing_rows(curated: DataFrame) -> DataFrame:
    out = trailing_returns(curated, key="symbol", price="close")
    return out.select(F.col("symbol").alias("ticker"), "date", "close", *RETURN_COLUMNS, "label")


def feature_rows(curated: DataFrame) -> DataFrame:
    feats = complete_signal_rows(rolling_signal_features(curated, ["symbol"]))
    return feats.select(F.col("symbol").alias("ticker"), "date", *SIGNAL_FEATURES)


# name -> (row builder, schema, rows of history a row depends on, filled price column)
DERIVED = {"trailing_returns": (trailing_rows, TRAILING_SCHEMA, 252, "close"),
           "signal_features": (feature_rows, FEATURE_SCHEMA, 21, "adj_close")}


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refresh_tails(store: VersionedTable, table: VersionedTable, changed: DataFrame,
                  name: str, tag: str) -> None:
    """Recompute the rows of ``table`` that the changed bars reach.

    A changed bar at date d0 moves its ticker's rows from d0 on (returns look
    back a fixed number of rows, the filled price carries forward). Those
    rows are recomputed from the ticker's bars since d0 plus a bounded
    context before it: the last CONTEXT_YEARS years, or the ticker's full
    history when that context holds too few rows or starts on a missing
    price. Only the year partitions from the earliest d0 on are rewritten.
    """
    build, _, lookback, price = DERIVED[name]
    starts = changed.groupBy("symbol").agg(F.min("date").alias("_d0")).cache()
    first = starts.agg(F.min("_d0")).first()[0]
    if first is None:
        return
    curated = store.read().drop("year")
    tickers = curated.join(starts, "symbol")
    window_start = F.make_date(F.year("_d0") - CONTEXT_YEARS, F.lit(1), F.lit(1))
    in_window = tickers.where(F.col("date") >= window_start)
    check = in_window.groupBy("symbol").agg(
        F.sum(F.when(F.col("date") < F.col("_d0"), 1).otherwise(0)).alias("_before"),
        F.min_by(F.col(price), F.col("date")).isNull().alias("_gap"))
    older = tickers.where(F.col("date") < window_start).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_older"))
    full = (check.join(older, "symbol")
            .where((F.col("_before") < lookback) | F.col("_gap")).select("symbol"))
    context = in_window.join(full, "symbol", "left_anti").unionByName(
        tickers.join(full, "symbol", "left_semi"))
    rows = build(context.drop("_d0"))
    fresh = (rows.join(starts.withColumnRenamed("symbol", "ticker"), "ticker")
             .where(F.col("date") >= F.col("_d0")).drop("_d0"))
    years = list(range(first.year, max(first.year, store_max_year(store)) + 1))
    kept = (table.read(years).join(starts.withColumnRenamed("symbol", "ticker"),
                                   "ticker", "left")
            .where(F.col("_d0").isNull() | (F.col("date") < F.col("_d0"))).drop("_d0"))
    table.commit(kept.unionByName(fresh.withColumn("year", F.year("date"))), years, [tag])
    starts.unpersist()


def store_max_year(store: VersionedTable) -> int:
    years = [int(y) for y in store.manifest]
    return max(years) if years else 0


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Identity of the stream that keeps its state in ``checkpoint``.

    Epochs count from 0 in every new checkpoint, so they name a batch only
    together with this id.
    """
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def stream_prices(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                  derived: list[str] = (), max_files_per_trigger: int = 1) -> None:
    """Run the price stream over every file now in ``landing_dir``.

    Keeps the curated store under ``root`` and the named derived tables
    (``trailing_returns``, ``signal_features``) current; returns when the
    available files are processed. Calling it again later resumes from the
    checkpoint.
    """
    tables = {name: VersionedTable(spark, f"{root}/{name}", "year", DERIVED[name][1])
              for name in derived}

    def apply(batch: DataFrame, epoch: int) -> None:
        store = curated_store(spark, root)
        tag = f"{stream_id(spark, checkpoint)}-{epoch}"
        rows = with_nan_as_null(batch.select(*PRICE_COLUMNS))
        todo = [n for n, t in tables.items() if tag not in t.applied()]
        if tag in store.applied() and not todo:
            return
        changed = merge_rows(store, rows, [tag])
        for name in todo:
            refresh_tails(store, tables[name], changed, name, tag)

    source = (spark.readStream.schema(PRICES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    _run(source.writeStream.foreachBatch(apply), checkpoint)


def curated_from_stream(spark: SparkSession, root: str) -> DataFrame:
    return curated_store(spark, root).read().drop("year")


def derived_from_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return VersionedTable(spark, f"{root}/{name}", "year", DERIVED[name][1]).read().drop("year")


def stream_requests(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                    answer: Callable[[DataFrame], DataFrame], schema: str,
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Answer the requests now in ``landing_dir`` with ``answer``; returns all
    answers so far.

    Repeated request ids are dropped by the stream's own deduplication,
    whose seen-id state is partitioned and saved with the checkpoint, so a
    copy logged in a later file is not answered again, across restarts too.
    A micro-batch replayed after a restart finds its epoch recorded and is
    skipped.
    """
    answers = VersionedTable(spark, f"{root}/answers", "epoch", schema)

    def apply(batch: DataFrame, epoch: int) -> None:
        tag = f"{stream_id(spark, checkpoint)}-{epoch}"
        if tag in answers.applied():
            return
        part = answers.version + 1
        batch.persist()
        try:
            out = answer(batch).withColumn("epoch", F.lit(part).cast("long"))
            answers.commit(out, [part], [tag])
        finally:
            batch.unpersist()

    source = (spark.readStream.schema(SIGNAL_REQUESTS_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
              .dropDuplicates(["request_id"]))
    _run(source.writeStream.foreachBatch(apply), checkpoint)
    return VersionedTable(spark, f"{root}/answers", "epoch", schema).read().drop("epoch")


def stream_baskets(spark: SparkSession, landing_dir: str, curated: DataFrame, root: str,
                   checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Basket answers of the streamed request log."""
    return stream_requests(spark, landing_dir, root, checkpoint,
                           lambda reqs: basket_answers(reqs, curated), BASKET_SCHEMA, max_files_per_trigger)


def stream_signals(spark: SparkSession, landing_dir: str, curated: DataFrame,
                   model: EnsembleModel, root: str, checkpoint: str,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Signals of the streamed request log, scored with ``model`` (loaded
    once by the caller for the whole run)."""
    return stream_requests(
        spark, landing_dir, root, checkpoint,
        lambda reqs: request_signals(model, signal_request_features(reqs, curated)),
        SIGNAL_SCHEMA, max_files_per_trigger)
