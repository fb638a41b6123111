import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerforge.models import boosting
from tickerforge.models.boosting import BoostingParams, fit_boosted_trees
from tickerforge.models.ensemble import EnsembleModel, EnsembleParams, fit_ensemble, soft_vote
from tickerforge.models.forest import fit_random_forest
from tickerforge.models.labels import encode, fit_label_codes
from tickerforge.models.scaling import fit_scaling
from tickerforge.models.scoring import with_probabilities
from tickerforge.session import run_path


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    model = fit_scaling(df, ["a", "b"])
    out = model.transform(df).orderBy("a").collect()
    assert [round(r.a_scaled, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.b_scaled for r in out] == [0.0, 0.0, 0.0]


def test_label_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("Sell",), ("Hold",), ("Hold",), ("Buy",)], "label string")
    classes = fit_label_codes(df)
    codes = [r[0] for r in df.select(encode(classes)).collect()]
    assert codes == [2, 1, 1, 0]


def test_soft_vote_averages_probabilities(spark):
    df = spark.createDataFrame([([0.6, 0.4], [0.6, 0.4], [0.1, 0.9])],
                               "a array<double>, b array<double>, c array<double>")
    r = soft_vote(df, ["a", "b", "c"], 2).first()
    assert r.predicted == 1
    assert r.mean_probability == pytest.approx([1.3 / 3, 1.7 / 3])


def test_probabilities_of_any_batch_size(spark):
    rows = spark.range(25_000).selectExpr("id", "IF(id % 2 = 0, id, NULL) AS a", "CAST(id AS double) AS b")
    scored = with_probabilities(rows, ["a", "b"], "p", lambda x: np.column_stack([np.isnan(x[:, 0]), x[:, 1], -x[:, 1]]))
    assert scored.schema["p"].dataType.simpleString() == "array<double>"
    assert scored.where("p != array(id % 2, id, -id)").count() == 0
    assert scored.where("id < 0").collect() == []


def test_boosting_probabilities(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 2))
    y = (x[:, 0] > 0).astype(int) + (x[:, 1] > 1).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)],
                               "a double, b double, y int")
    model = fit_boosted_trees(df, ["a", "b"], "y", 3,
                              BoostingParams(rounds=4, learning_rate=0.3, max_depth=3))
    p = np.array([r.probability for r in model.transform(df).collect()])
    assert np.allclose(p.sum(axis=1), 1.0)
    assert (p.argmax(axis=1) == y).mean() > 0.8


def test_boosting_passes_do_not_grow_with_depth(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    df = spark.createDataFrame([(*map(float, p), int(p[0] > 0) + int(p[1] > p[2])) for p in x],
                               "a double, b double, c double, y int")
    jobs = []
    for depth in (1, 5):
        group = f"boosting-depth-{depth}"
        spark.sparkContext.setJobGroup(group, group)
        model = fit_boosted_trees(df, ["a", "b", "c"], "y", 3, BoostingParams(rounds=3, max_depth=depth, learning_rate=0.3))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    # The tables by bins give what a walk through every tree gives, for missing values too.
    points = np.vstack([x, [[np.nan, 0.0, 0.0]]])
    walked = np.zeros((len(points), 3))
    for trees in model.trees:
        for k, tree in enumerate(trees):
            walked[:, k] += tree.leaf[tree.route_values(points, 5)]
    assert np.allclose(model.margins(points), walked)


def test_forest_size_is_bounded_by_its_bins(spark):
    rows = spark.range(6400).select((F.col("id") % 64).cast("double").alias("x"),
                                    (F.floor(F.col("id") % 64 / 16) % 2).cast("int").alias("y"))
    model = fit_random_forest(rows, ["x"], "y", 2, trees=5)
    assert all(len(tree.feature) <= 2 * 32 - 1 for tree in model.trees)
    scored = model.transform(rows).collect()
    assert all(sum(r.probability) == pytest.approx(1.0) for r in scored)
    assert np.mean([int(np.argmax(r.probability)) == r.y for r in scored]) > 0.9


def test_bundle_round_trip(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 2))
    y = (x[:, 0] > 0).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)],
                               "a double, b double, y int")
    params = EnsembleParams(BoostingParams(rounds=2, max_depth=2), forest_trees=5)
    model = fit_ensemble(df, ["a", "b"], "y", ["Buy", "Hold"], params)
    path = run_path(spark, "test_bundle")
    model.save(spark, path)
    loaded = EnsembleModel.load(spark.newSession(), path)
    before = [r.predicted for r in model.predict(df).orderBy("a").collect()]
    after = [r.predicted for r in loaded.predict(df).orderBy("a").collect()]
    assert before == after and loaded.classes == ["Buy", "Hold"]


def test_margin_tables_of_fits_side_by_side_stay_apart():
    def stump(cut, leaf):
        tree = boosting.Tree.empty(1)
        tree.feature[0], tree.threshold[0], tree.leaf[1], tree.leaf[2] = 0, cut, -leaf, leaf
        return tree

    cuts = [[0.0, 1.0], [0.5]]
    bins = np.array([[0, 0], [1, 1], [2, 0]])
    fits = {name: [[(stump(cut, leaf), (0, 1)), (stump(1.0, 2.0), (0, 0))] for cut in (0.0, 1.0)]
            for name, leaf in (("first", 1.0), ("second", 10.0))}
    for rounds in (1, 2, 2):
        for name, leaf in (("first", 1.0), ("second", 10.0)):
            tables = boosting._tables_so_far(name, fits[name][:rounds], cuts, 2)
            sums = np.array([-1.0, 1.0, 1.0]) + (np.array([-1.0, -1.0, 1.0]) if rounds == 2 else 0)
            expected = np.column_stack([leaf * sums, 2.0 * rounds * np.array([-1.0, -1.0, 1.0])])
            assert np.array_equal(boosting.table_margins(tables, bins, 2), expected)
