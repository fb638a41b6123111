"""Reports over the labelled panel and the raw inputs: class sizes, scaling,
stage sizes, return distributions, sector summaries, coverage and load
validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.operators import distributions as D
from tickerforge.operators import requests as R
from tickerforge.operators.curation import superseded_deliveries
from tickerforge.operators.quantiles import approx_quantiles, ceil_fraction
from tickerforge.plans.panel import (
    PANEL_FEATURES,
    RETURN_COLUMNS,
    curated_prices,
    fundamentals_first_row,
    joined_rows,
    labelled_panel,
    panel_build,
    securities_lookup,
    trailing_returns_table,
)
from tickerforge.session import run_path
from tickerforge.sources.tables import (
    read_fundamentals,
    read_prices,
    read_securities,
    read_signal_requests,
)

# Share of the panel held out as the test set.
TEST_FRACTION = 0.2
# History a ticker needs before its 12-month return exists, in rows.
MIN_PANEL_HISTORY = 253
# Quantiles of the approximate return report.
REPORT_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
# Ranks kept per day in the top-returns report.
TOP_RETURNS = 10


def label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label present, its integer code and its number of panel rows."""
    return (labelled_panel(spark, data_dir).groupBy("label", "label_encoded")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def feature_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of each panel feature, as saved with the panel."""
    return panel_build(spark, data_dir).scaling.table(spark)


def panel_stage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the training stages: curated, joined, panel, train and test."""
    curated = curated_prices(spark, data_dir)
    n_curated = curated.count()
    n_joined = joined_rows(curated, fundamentals_first_row(spark, data_dir),
                           securities_lookup(spark, data_dir)).count()
    n_panel = labelled_panel(spark, data_dir).count()
    n_test = ceil_fraction(n_panel, TEST_FRACTION)
    d = len(PANEL_FEATURES)
    rows = [("curated_prices", n_curated, None), ("joined", n_joined, None),
            ("panel", n_panel, d), ("train", n_panel - n_test, d), ("test", n_test, d)]
    return spark.createDataFrame(rows, "stage string, n_rows bigint, n_features int")


# ------------------------------------------------------------- distributions

def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of the 3-month return per label."""
    return D.box_stats(labelled_panel(spark, data_dir), "label", "ret_3m")


def return_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows whose 3-month return lies outside their label's whiskers."""
    panel = labelled_panel(spark, data_dir)
    stats = D.box_stats(panel, "label", "ret_3m")
    return D.box_outliers(panel, stats, "label", "ret_3m").select("ticker", "date", "label",
                                                                  "ret_3m")


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-bin histogram of the 3-month return, empty bins included."""
    return D.histogram(labelled_panel(spark, data_dir), "ret_3m")[0]


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the 3-month return, scaled to the histogram."""
    panel = labelled_panel(spark, data_dir)
    _, width = D.histogram(panel, "ret_3m")
    return D.kernel_density(panel, "ret_3m", width)


def return_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-month and 6-month return with the label, for every panel row."""
    return labelled_panel(spark, data_dir).select("ticker", "date", "ret_3m", "ret_6m", "label")


def return_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned scatter of 3-month against 6-month return by label."""
    return D.scatter_grid(labelled_panel(spark, data_dir), "ret_3m", "ret_6m", "label")


def return_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write scatter, box statistics, histogram and density of the 3-month
    return under ``out_dir``; returns one row per written output."""
    out_dir = out_dir or run_path(spark, "return_profile")
    outputs = {
        "scatter_points": return_scatter_points(spark, data_dir),
        "scatter_grid": return_scatter_grid(spark, data_dir),
        "box_stats": return_box_stats(spark, data_dir),
        "histogram": return_histogram(spark, data_dir),
        "density": return_density(spark, data_dir),
    }
    rows = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "output string, path string, n_rows bigint")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the 3-month return per label."""
    return approx_quantiles(labelled_panel(spark, data_dir), ["label"], "ret_3m",
                            REPORT_QUANTILES, accuracy=1000)


# ------------------------------------------------------------ panel summaries

def sector_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows by sector (as stored), calendar year and label."""
    return (labelled_panel(spark, data_dir)
            .groupBy("sector", F.year("date").alias("year"), "label")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def latest_ticker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel ticker's most recent row."""
    cols = ["date", "close", "sector", *RETURN_COLUMNS, "label"]
    latest = (labelled_panel(spark, data_dir).groupBy("ticker")
              .agg(F.max_by(F.struct(*cols), "date").alias("r")))
    return latest.select("ticker", *[F.col(f"r.{c}").alias(c) for c in cols])


def sector_mean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trailing returns per sector and day."""
    return (labelled_panel(spark, data_dir).groupBy("sector", "date")
            .agg(F.count(F.lit(1)).alias("n_tickers"),
                 *[F.avg(c).alias(f"mean_{c}") for c in RETURN_COLUMNS]))


def top_3m_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten panel tickers with the highest 3-month return on each day.

    ``row_number() <= 10`` lets Spark keep a per-day top ten inside every
    task before the shuffle, so a day's group never arrives whole.
    """
    w = Window.partitionBy("date").orderBy(F.col("ret_3m").desc(), F.col("ticker").asc())
    ranked = labelled_panel(spark, data_dir).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= TOP_RETURNS).select(
        "date", F.col("rank").cast("int").alias("rank"), "ticker", "ret_3m", "label")


def ticker_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated and panel rows of every priced ticker, and the first reason a
    ticker is missing from the panel."""
    curated = curated_prices(spark, data_dir)
    priced = curated.groupBy(F.col("symbol").alias("ticker")).agg(
        F.count(F.lit(1)).alias("price_rows"))
    in_panel = labelled_panel(spark, data_dir).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("panel_rows"))
    fund = fundamentals_first_row(spark, data_dir).select("ticker").where(
        F.col("ticker").isNotNull()).withColumn("_f", F.lit(True))
    sec = securities_lookup(spark, data_dir).select("ticker").withColumn("_s", F.lit(True))
    out = (priced.join(in_panel, "ticker", "left").join(fund, "ticker", "left")
           .join(sec, "ticker", "left")
           .withColumn("panel_rows", F.coalesce("panel_rows", F.lit(0)).cast("long")))
    reason = (F.when(F.col("panel_rows") > 0, F.lit(None).cast("string"))
              .when(F.col("_f").isNull(), "no_fundamentals")
              .when(F.col("_s").isNull(), "no_sector")
              .when(F.col("price_rows") < MIN_PANEL_HISTORY, "short_history")
              .otherwise("incomplete"))
    return out.select("ticker", "price_rows", "panel_rows", reason.alias("reason"))


def apply_saved_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing returns of every curated row scaled with the panel's saved
    means and scales (not refitted)."""
    scaling = panel_build(spark, data_dir).scaling
    rets = trailing_returns_table(spark, data_dir)
    return scaling.transform(rets, features=RETURN_COLUMNS).select(
        "ticker", "date", *[f"{c}_scaled" for c in RETURN_COLUMNS])


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers with a curated bar, per calendar year
    (HyperLogLog++ sketch, 1% relative standard deviation)."""
    return (curated_prices(spark, data_dir).groupBy(F.year("date").alias("year"))
            .agg(F.approx_count_distinct("symbol", 0.01).cast("double").alias("approx_tickers")))


# ------------------------------------------------------------ load validation

def input_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw input that break each load rule; all ten rules listed."""
    prices = read_prices(spark, data_dir)
    curated = curated_prices(spark, data_dir)
    p = prices.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    p_distinct = prices.distinct().count()
    superseded = superseded_deliveries(prices).count()
    c = curated.agg(
        F.sum(F.when(F.col("close").isNull(), 1).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("close") <= 0, 1).otherwise(0)).alias("not_positive")).first()
    f = read_fundamentals(spark, data_dir)
    f_null = f.where(F.col("ticker").isNull()).count()
    f_rep = (f.where(F.col("ticker").isNotNull()).groupBy("ticker")
             .agg((F.count(F.lit(1)) - 1).alias("extra")).agg(F.sum("extra")).first()[0])
    s = read_securities(spark, data_dir)
    s_rep = (s.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .agg(F.sum("n")).first()[0])
    req = read_signal_requests(spark, data_dir)
    r_rows = req.count()
    once = R.distinct_requests(req)
    r_distinct = once.count()
    invalid = R.request_ranges(once).where(~F.col("valid")).count()
    with_members = R.request_members(once).select("request_id").distinct()
    empty = (once.where(F.col("form").isin(*R.TICKER_FORMS))
             .join(with_members, "request_id", "left_anti").count())
    rows = [
        ("prices", "extra_copy", p - p_distinct),
        ("prices", "superseded", superseded),
        ("prices", "close_missing", c["missing"] or 0),
        ("prices", "close_not_positive", c["not_positive"] or 0),
        ("fundamentals", "ticker_null", f_null),
        ("fundamentals", "ticker_repeated", f_rep or 0),
        ("securities", "ticker_repeated", s_rep or 0),
        ("signal_requests", "extra_copy", r_rows - r_distinct),
        ("signal_requests", "range_invalid", invalid),
        ("signal_requests", "ticker_list_empty", empty),
    ]
    return spark.createDataFrame(rows, "table_name string, rule string, n_rows bigint")


def input_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each raw input in stored order, as JSON text.

    Stored order is (file, row position in file), read from the scan's
    hidden metadata, so the preview is a distributed top-n, not a collect.
    """
    readers = {"prices": read_prices, "fundamentals": read_fundamentals,
               "securities": read_securities, "signal_requests": read_signal_requests}
    out = None
    for name, reader in readers.items():
        df = reader(spark, data_dir)
        cols = df.columns
        ordered = (df.select(F.to_json(F.struct(*cols)).alias("row_json"),
                             F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.row_index").alias("_row"))
                   .orderBy("_file", "_row").limit(n))
        w = Window.orderBy("_file", "_row")
        part = ordered.select(F.lit(name).alias("table_name"),
                              F.row_number().over(w).cast("int").alias("row_number"), "row_json")
        out = part if out is None else out.unionByName(part)
    return out



def ticker_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst peak-to-trough fall of each ticker's close over its curated history.

    The running peak is the highest non-null close up to each day; the
    drawdown is ``close / peak - 1``. The trough is the day of the lowest
    drawdown (earliest on ties), reported with the peak it fell from.
    """
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    curated = curated_prices(spark, data_dir)
    falls = (curated.withColumn("peak", F.max("close").over(w))
             .withColumn("drawdown", F.when((F.col("peak") > 0) & F.col("close").isNotNull(),
                                            F.col("close") / F.col("peak") - 1)))
    worst = falls.groupBy(F.col("symbol").alias("ticker")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.struct("drawdown", "date", "peak"),
                 F.struct(F.coalesce("drawdown", F.lit(float("inf"))), "date")).alias("w"))
    return worst.select("ticker", "n_rows", F.col("w.drawdown").alias("max_drawdown"),
                        F.when(F.col("w.drawdown").isNotNull(), F.col("w.date")).alias("trough_date"),
                        F.when(F.col("w.drawdown").isNotNull(), F.col("w.peak")).alias("peak_close"))
