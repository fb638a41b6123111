"""Dashboard request handling: ranges, typed ticker lists, range joins to the
curated prices and the cross-ticker basket sum.

Requests are answered in bulk: one plan answers every request of the log,
so the price table is scanned once however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import split_ticker_list

# Look-back used when a request gives no start date, in calendar days.
DEFAULT_LOOKBACK_DAYS = 365
# Ticker of the market index chart.
INDEX_TICKER = "^EQX"
TICKER_FORMS = ("basket", "signals")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; rows equal in request_id are copies."""
    return requests.dropDuplicates(["request_id"])


def with_range(requests: DataFrame) -> DataFrame:
    """Append each request's resolved ``as_of``, ``start``, ``end`` and ``valid``.

    ``as_of`` is the calendar date of the submission; a missing start is
    ``as_of - 365`` days and a missing end is ``as_of``. ``valid`` is
    ``start < end``; an invalid range selects no prices.
    """
    as_of = F.to_date("submitted_at")
    return requests.withColumns({
        "as_of": as_of,
        "start": F.coalesce("start_date", F.date_sub(as_of, DEFAULT_LOOKBACK_DAYS)),
        "end": F.coalesce("end_date", as_of),
    }).withColumn("valid", F.col("start") < F.col("end"))


def request_ranges(requests: DataFrame) -> DataFrame:
    """The resolved [start, end) range of each request, see ``with_range``."""
    return with_range(requests).select("request_id", "form", "as_of", "start", "end", "valid")


def with_request(rows: DataFrame, per_request: DataFrame) -> DataFrame:
    """Join ``per_request``, which has one row per request, to rows of requests.

    The log of requests compresses well, so its measured size would let Spark
    collect it on the driver and send it to every task, where it fills far
    more memory. Both sides are dealt by request already and are merged.
    """
    return rows.join(per_request.hint("merge"), "request_id")


def request_members(requests: DataFrame) -> DataFrame:
    """Typed ticker lists of basket and signals requests as ordered members.

    Items are trimmed, empty items dropped, case and repeats kept; position
    is the 0-based index among kept items. A null list gives no rows.
    """
    return (requests.where(F.col("form").isin(*TICKER_FORMS))
            .select("request_id", "form",
                    F.posexplode(split_ticker_list("tickers")).alias("position", "ticker"))
            .withColumn("position", F.col("position").cast("int")))


def in_touched_quarters(ranges: DataFrame, curated: DataFrame) -> DataFrame:
    """The bars from the first to the last quarter that any of ``ranges`` touches.

    Bars without a column ``quarter`` are returned as they are.
    """
    if "quarter" not in curated.columns:
        return curated
    touched = ranges.where(F.col("start") < F.col("end")).agg(
        F.trunc(F.min("start"), "quarter"), F.trunc(F.date_sub(F.max("end"), 1), "quarter")).first()
    return curated.where(F.col("quarter").between(*touched))


def bars_in_ranges(members: DataFrame, curated: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """Range join of (ticker, start, end) member rows to curated bars with
    ``start <= date < end``.

    The join is an equi-join on (ticker, calendar month): each member row is
    expanded to the months its range touches, so the join never pairs a
    request with a ticker's whole history, and a hot ticker shared by many
    requests spreads over its months instead of one join key. Invalid ranges
    expand to nothing.

    The months of a long request log fill far more memory than its file
    suggests, so both sides are shuffled and neither is sent whole to every task.

    Where ``curated`` is stored in folders by ``quarter``, those that no range
    touches are not read.
    """
    curated = in_touched_quarters(members, curated)
    columns = columns or [c for c in curated.columns if c not in ("symbol", "date", "quarter")]
    month_seq = F.sequence(F.trunc("start", "MM"), F.trunc(F.date_sub("end", 1), "MM"),
                           F.expr("INTERVAL 1 MONTH"))
    expanded = (members.where(F.col("start") < F.col("end"))
                .withColumn("_month", F.explode(month_seq)))
    bars = curated.select(F.col("symbol").alias("ticker"), "date",
                          F.trunc("date", "MM").alias("_month"), *columns)
    joined = expanded.hint("merge").join(bars, ["ticker", "_month"])
    return joined.where((F.col("date") >= F.col("start")) & (F.col("date") < F.col("end"))).drop(
        "_month")


def basket_sums(members: DataFrame, ranges: DataFrame, curated: DataFrame) -> DataFrame:
    """Summed close across each basket's members on the first member's dates.

    Output dates are those where the first member (position 0) has a bar in
    range; ``basket_close`` sums close over every member occurrence (a
    ticker typed twice adds twice) when every occurrence has a non-null
    close that day, else null. Members are collapsed to (ticker, count)
    before the join so a repeated ticker is fetched once.
    """
    sizes = members.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n_members"))
    weighted = (members.groupBy("request_id", "ticker")
                .agg(F.count(F.lit(1)).alias("mult"),
                     (F.min("position") == 0).alias("is_first")))
    bars = bars_in_ranges(with_request(weighted, ranges.select("request_id", "start", "end")), curated, ["close"])
    per_day = (bars.groupBy("request_id", "date")
               .agg(F.max("is_first").alias("has_first"),
                    F.sum(F.when(F.col("close").isNotNull(), F.col("mult"))).alias("n_present"),
                    F.sum(F.col("close") * F.col("mult")).alias("total")))
    out = with_request(per_day.where("has_first"), sizes)
    return out.select("request_id", "date", "n_members",
                      F.when(F.col("n_present") == F.col("n_members"), F.col("total"))
                      .alias("basket_close"))


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Find the requests that repeat an earlier one in form, typed tickers and range.

    A popular request can make up much of the log. Each window therefore
    covers one hour of equal requests, and the totals of earlier hours are
    added from a table with one row per hour.
    """
    # Text of all four values; null and an empty string stay different.
    entry = F.to_json(F.struct("form", "tickers", "start", "end"))
    hour = F.struct(F.col("as_of").alias("day"), F.hour("submitted_at").alias("hour"))
    asked = with_range(requests).select("request_id", "form", "submitted_at",
                                        entry.alias("entry"), hour.alias("hour"))

    within = Window.partitionBy("entry", "hour").orderBy("submitted_at", "request_id")
    numbered = asked.withColumns({"n_within": F.row_number().over(within) - 1,
                                  "previous_within": F.lag("request_id").over(within)})
    hours = asked.groupBy("entry", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("submitted_at", "request_id"))["request_id"].alias("latest"))
    by_hour = Window.partitionBy("entry").orderBy("hour")
    before = hours.select(
        "entry", "hour", F.lag("latest").over(by_hour).alias("previous_before"),
        (F.sum("n").over(by_hour) - F.col("n")).alias("n_before"))

    n_earlier = F.col("n_within") + F.col("n_before")
    return numbered.join(before, ["entry", "hour"]).select(
        "request_id", "form", (n_earlier > 0).alias("is_hit"), n_earlier.alias("n_earlier"),
        F.coalesce("previous_within", "previous_before").alias("previous_request_id"))
