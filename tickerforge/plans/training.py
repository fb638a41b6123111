"""Training jobs: the seeded split, feature elimination, neighbours and
oversampling, the three ensemble members, the full training run, its
evaluation and the save/load round trip.

Fitted models are written to the shared folder once per application and
input folder, so the member reports, the evaluation and the round trip all
read the same saved bundle.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.models.ensemble import EnsembleModel, fit_ensemble
from tickerforge.models.labels import decode
from tickerforge.models.neighbours import class_neighbours
from tickerforge.models.oversampling import oversample
from tickerforge.models.sampling import row_hash, take_smallest
from tickerforge.models.selection import eliminate_features, ranking_table
from tickerforge.operators import metrics as M
from tickerforge.operators.quantiles import ceil_fraction
from tickerforge.plans.analytics import TEST_FRACTION, return_profile
from tickerforge.plans.panel import SCALED_FEATURES, labelled_panel, panel_build
from tickerforge.session import materialize, run_path, session_artifact
from tickerforge.sources.tables import count_unparsed, read_csv_table, table_path

log = logging.getLogger(__name__)

SEED = 42
KEYS = ["ticker", "date"]
# The three trailing returns, scaled: the points of neighbours and members.
RETURN_POINTS = ["ret_3m_scaled", "ret_6m_scaled", "ret_12m_scaled"]
LABEL = "label_encoded"


# ------------------------------------------------------------------- split

def split_panel(panel: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Tag every row 'train' or 'test'; exactly ceil(fraction n) rows are test.

    Membership is the smallest hashes of (seed, ticker, date), found by the
    exact rank cut, so it is the same on every run and partitioning.
    """
    n = panel.count()
    hashed = panel.withColumn("_h", row_hash(seed, *KEYS))
    tagged = take_smallest(hashed, "_h", KEYS, ceil_fraction(n, fraction), out="_test")
    return tagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_h",
                                                                                       "_test")


def write_split_outputs(split: DataFrame, out_dir: str, features: list[str]) -> dict[str, str]:
    """Write train/test features and labels as four CSV outputs with header
    rows; each carries ticker and date so features and labels rejoin."""
    paths = {}
    for part in ("train", "test"):
        rows = split.where(F.col("split") == part)
        for kind, cols in (("features", features), ("labels", [LABEL])):
            path = f"{out_dir}/{part}_{kind}"
            rows.select(*KEYS, *cols).write.mode("overwrite").option("header", True).csv(path)
            paths[f"{part}_{kind}"] = path
    return paths


def scaled_features(panel: DataFrame) -> list[str]:
    """The scaled features that ``panel`` has."""
    return [c for c in SCALED_FEATURES if c in panel.columns]


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel split 80/20, stored once per application."""
    def build(path: str) -> None:
        split = split_panel(labelled_panel(spark, data_dir))
        split.select(*KEYS, "split", *scaled_features(split), LABEL).write.mode("overwrite").parquet(
            f"{path}/split")
        write_split_outputs(spark.read.parquet(f"{path}/split"), path, scaled_features(split))

    return spark.read.parquet(f"{session_artifact(spark, 'split', data_dir, build)}/split")


def split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the panel; the four CSV outputs are written too."""
    return split_table(spark, data_dir)


# ------------------------------------------------------- selection, balance

def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive elimination over the five scaled panel features, keeping three."""
    rows = eliminate_features(labelled_panel(spark, data_dir), SCALED_FEATURES, LABEL, keep=3)
    return ranking_table(spark, rows)


def same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest same-class panel rows of every panel row."""
    nb = class_neighbours(labelled_panel(spark, data_dir), KEYS, RETURN_POINTS, LABEL)
    return nb.select(*KEYS, "rank", "neighbour_ticker", "neighbour_date", "distance")


def class_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows balanced with synthetic rows to the largest class."""
    out = oversample(labelled_panel(spark, data_dir), KEYS, RETURN_POINTS, LABEL, seed=SEED)
    return out.select(*KEYS, *RETURN_POINTS, F.col(LABEL).cast("int").alias(LABEL), "synthetic")


# -------------------------------------------------------------- members

def panel_members(spark: SparkSession, data_dir: str) -> EnsembleModel:
    """The ensemble fitted on every panel row (scaled returns, label codes)."""
    def build(path: str) -> None:
        panel = panel_build(spark, data_dir)
        model = fit_ensemble(panel.table(spark), RETURN_POINTS, LABEL, list(panel.classes))
        model.save(spark, path)

    return EnsembleModel.load(spark, session_artifact(spark, "panel_members", data_dir, build))


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of the boosted-tree member for every panel row."""
    model = panel_members(spark, data_dir)
    return model.boost.transform(labelled_panel(spark, data_dir)).select(*KEYS, "probability")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of the random-forest member for every panel row."""
    model = panel_members(spark, data_dir)
    scored = model.member_probabilities(labelled_panel(spark, data_dir))
    return scored.select(*KEYS, F.col("p_forest").alias("probability"))


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and centred intercepts of the logistic member."""
    model = panel_members(spark, data_dir)
    return spark.createDataFrame(model.logistic.table(), "class_code int, term string, coefficient double")


def ensemble_soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member probabilities, their mean and the voted class of every panel row."""
    model = panel_members(spark, data_dir)
    voted = model.predict(labelled_panel(spark, data_dir))
    return voted.select(*KEYS, "p_boost", "p_forest", "p_logistic", "mean_probability",
                        "predicted")


# ------------------------------------------------------------ training run

def run_training(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole training job from the raw inputs in ``data_dir`` to a saved
    bundle, split outputs, evaluation and return profile under ``out_dir``.

    Returns one row: panel/train/test sizes, oversampled size, selected
    features and test accuracy.
    """
    panel = panel_build(spark, data_dir)
    classes = list(panel.classes)
    log.info("classes: %s", classes)
    split = split_table(spark, data_dir)
    features = scaled_features(split)
    write_split_outputs(split, f"{out_dir}/split", features)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()
    log.info("panel %d rows, train %d, test %d", n_train + n_test, n_train, n_test)
    ranking = eliminate_features(train, features, LABEL, keep=3)
    selected = [f for f, _, _, keep in ranking if keep]
    log.info("selected features: %s", selected)
    balanced = materialize(oversample(train, KEYS, selected, LABEL, seed=SEED), run_path(spark, "balanced-rows"))
    n_balanced = balanced.count()
    log.info("oversampled training rows: %d", n_balanced)
    model = fit_ensemble(balanced, selected, LABEL, classes, scaling=panel.scaling)
    # Scored once, by the model in memory; every report and the round trip read this table.
    preds = materialize(decoded_predictions(model, test), f"{out_dir}/predictions")
    model.save(spark, f"{out_dir}/model")
    evaluation = evaluate_predictions(preds)
    evaluation["report"].write.mode("overwrite").parquet(f"{out_dir}/evaluation/report")
    evaluation["confusion"].write.mode("overwrite").parquet(f"{out_dir}/evaluation/confusion")
    evaluation["accuracy"].write.mode("overwrite").parquet(f"{out_dir}/evaluation/accuracy")
    accuracy = spark.read.parquet(f"{out_dir}/evaluation/accuracy").first()["accuracy"]
    log.info("test accuracy: %.4f", accuracy)
    return_profile(spark, data_dir, f"{out_dir}/profile")
    row = (n_train + n_test, n_train, n_test, n_balanced, selected, float(accuracy))
    return spark.createDataFrame(
        [row], "n_panel bigint, n_train bigint, n_test bigint, n_oversampled bigint, "
               "selected_features array<string>, accuracy double")


def import_csv_files(spark: SparkSession, files: dict[str, str], out_dir: str) -> str:
    """Store CSV exports (table name to location) as typed tables in
    ``out_dir/tables`` and return that folder.

    ``out_dir/unparsed`` gets the number of unreadable values per file and
    column. Both must not exist yet.
    """
    reports = [count_unparsed(spark, path, name) for name, path in files.items()]
    reduce(DataFrame.unionAll, reports).write.parquet(f"{out_dir}/unparsed")
    for name, path in files.items():
        read_csv_table(spark, path, name).write.parquet(table_path(f"{out_dir}/tables", name))
    return f"{out_dir}/tables"


def run_csv_training(spark: SparkSession, prices: str, fundamentals: str, securities: str,
                     out_dir: str) -> DataFrame:
    """``run_training`` from three CSV files with the vendor's headers."""
    files = {"prices": prices, "fundamentals": fundamentals, "securities": securities}
    return run_training(spark, import_csv_files(spark, files, out_dir), out_dir)


def training_output(spark: SparkSession, data_dir: str) -> str:
    """Location of the training run's outputs, run once per application."""
    def build(path: str) -> None:
        run_training(spark, data_dir, path).write.mode("overwrite").parquet(f"{path}/summary")

    return session_artifact(spark, "training_run", data_dir, build)


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary row of the training run."""
    return spark.read.parquet(f"{training_output(spark, data_dir)}/summary")


def decoded_predictions(model: EnsembleModel, rows: DataFrame) -> DataFrame:
    """Rows with true and predicted codes and labels."""
    scored = model.predict(rows)
    return scored.select(*KEYS, F.col(LABEL).alias("true_code"), "predicted",
                         decode(model.classes, F.col(LABEL)).alias("true_label"),
                         "predicted_label")


def evaluate_predictions(preds: DataFrame) -> dict:
    """Report (with an 'accuracy' row), confusion counts and accuracy; classes
    are the sorted union of true and predicted labels."""
    acc = M.accuracy(preds)
    report = M.classification_report(preds)
    acc_row = acc.select(F.lit("accuracy").alias("class_name"), F.col("accuracy").alias("precision"),
                         F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1"),
                         F.col("n_rows").alias("support"))
    return {"report": report.unionByName(acc_row), "confusion": M.confusion_matrix(preds),
            "accuracy": acc}


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation of the saved training bundle on the held-out test rows."""
    return spark.read.parquet(f"{training_output(spark, data_dir)}/evaluation/report")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows as the training run scored them before it saved the bundle,
    and as the saved bundle scores them in a fresh session."""
    out = training_output(spark, data_dir)
    loaded = EnsembleModel.load(spark.newSession(), f"{out}/model")
    test = split_table(spark, data_dir).where(F.col("split") == "test")
    before = spark.read.parquet(f"{out}/predictions").select(
        *KEYS, F.col("predicted").alias("predicted_before"),
        F.col("predicted_label").alias("label_before"))
    after = decoded_predictions(loaded, test).select(
        *KEYS, F.col("predicted").alias("predicted_after"),
        F.col("predicted_label").alias("label_after"))
    return before.join(after, KEYS).select(*KEYS, "predicted_before", "predicted_after",
                                           "label_before", "label_after")
