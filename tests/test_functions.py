
from tickerforge.functions import five_way_label, nan_to_null, ratio_minus_one, split_ticker_list


def test_five_way_label_thresholds_and_nan(spark):
    values = [0.21, 0.2, 0.1, -0.1, -0.2, -0.21, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    out = [r[0] for r in df.select(five_way_label(nan_to_null("r"))).collect()]
    assert out == ["StrongBuy", "Buy", "Hold", "Hold", "Sell", "StrongSell", "Hold", "Hold"]


def test_ratio_is_quotient_minus_one(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 1.0)], "a double, b double")
    out = [r[0] for r in df.select(ratio_minus_one("a", "b")).collect()]
    assert out[0] > 0.1 and out[1] is None and out[2] is None
    label = df.select(five_way_label(ratio_minus_one("a", "b"))).first()[0]
    assert label == "Buy"


def test_ticker_list_trims_and_drops_empty_items(spark):
    df = spark.createDataFrame([(" AB, cd ,,AB,",), (None,)], "t string")
    out = [r[0] for r in df.select(split_ticker_list("t")).collect()]
    assert out == [["AB", "cd", "AB"], None]
