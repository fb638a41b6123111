import os
import tempfile

import pandas as pd
import pytest

from tickerforge.plans.panel import labelled_panel
from tickerforge.plans.training import import_csv_files, scaled_features, write_split_outputs
from tickerforge.sources.tables import read_csv_table


def test_csv_reader_nulls_pandas_tokens(spark):
    folder = tempfile.mkdtemp(prefix="tickerforge-test-csv-")
    path = os.path.join(folder, "securities.csv")
    pd.DataFrame({
        "ticker": ["AB", "NA", "CD"], "security": ["Ab Co", "N/A", ""],
        "sec_filings": ["reports"] * 3, "sector": ["Energy ", "null", "NaN"],
        "sub_industry": ["x", "y", "z"], "hq_address": ["a", "b", "c"],
        "date_first_added": ["2001-02-03", "", "2005-06-07"], "cik": ["1", "2", "None"],
        "description": ["d", "e", "f"]}).to_csv(path, index=False)
    rows = {r.cik: r for r in read_csv_table(spark, path, "securities").collect()}
    assert rows[1].sector == "Energy " and str(rows[1].date_first_added) == "2001-02-03"
    assert rows[2].ticker is None and rows[2].security is None and rows[2].sector is None
    assert None in rows and rows[None].sector is None and rows[None].security is None


def test_split_outputs_have_headers_and_rejoin(spark):
    df = spark.createDataFrame(
        [("AB", "2020-01-02", "train", 0.5, 1), ("CD", "2020-01-02", "test", -0.5, 0)],
        "ticker string, date string, split string, f double, label_encoded int")
    out = tempfile.mkdtemp(prefix="tickerforge-test-split-")
    paths = write_split_outputs(df, out, ["f"])
    assert sorted(paths) == ["test_features", "test_labels", "train_features", "train_labels"]
    feats = spark.read.option("header", True).csv(paths["train_features"])
    labels = spark.read.option("header", True).csv(paths["train_labels"])
    assert feats.columns == ["ticker", "date", "f"] and labels.columns == ["ticker", "date",
                                                                         "label_encoded"]
    joined = feats.join(labels, ["ticker", "date"]).collect()
    assert [(r.ticker, r.f, r.label_encoded) for r in joined] == [("AB", "0.5", "1")]


@pytest.mark.parametrize("ratios", [True, False])
def test_panel_from_vendor_csv_files(spark, small_dir, ratios):
    folder = tempfile.mkdtemp(prefix="tickerforge-test-csv-")
    headers = {"fundamentals": {"ticker": "Ticker Symbol", "pe": "P/E", "roe": "ROE"},
               "securities": {"ticker": "Ticker symbol", "sector": "GICS Sector"}}
    files = {}
    for name in ("prices", "fundamentals", "securities"):
        table = pd.read_parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "fundamentals" and not ratios:
            table = table.drop(columns=["pe", "roe"])
        if name == "securities":  # a made-up value that is no number
            table = table.astype({"cik": object})
            table.loc[0, "cik"] = "unknown"
        files[name] = os.path.join(folder, f"{name}.csv")
        table.rename(columns=headers.get(name, {})).to_csv(files[name], index=False)
    tables = import_csv_files(spark, files, os.path.join(folder, "out"))
    unparsed = spark.read.parquet(os.path.join(folder, "out", "unparsed")).where("n_unparsed > 0").collect()
    assert [tuple(row) for row in unparsed] == [("securities", "cik", 1)]
    panel, stored = labelled_panel(spark, tables), labelled_panel(spark, small_dir)
    if ratios:
        assert panel.count() == stored.count() > 0
        assert panel.select("ticker", "date", "label", "pe").exceptAll(
            stored.select("ticker", "date", "label", "pe")).isEmpty()
    else:
        assert scaled_features(panel) == ["ret_3m_scaled", "ret_6m_scaled", "ret_12m_scaled"]
        assert panel.count() >= stored.count() > 0
