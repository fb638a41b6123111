import numpy as np
import pytest

from tickerforge.models import members
from tickerforge.models.members import LogisticModel, fit_logistic_regression


@pytest.fixture(scope="module")
def labelled(spark):
    """Labels that follow the first feature but for a little noise."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 2))
    y = np.digitize(x[:, 0] + 0.1 * rng.normal(size=600), [-0.8, 0.9])
    rows = spark.createDataFrame([(float(a), float(b), int(k)) for (a, b), k in zip(x, y)], "a double, b double, y int")
    return x, y, rows.coalesce(2).cache()


def test_logistic_fit_reaches_the_optimum_in_few_passes(labelled, monkeypatch):
    x, y, rows = labelled
    passes = []
    sums = members._derivatives
    monkeypatch.setattr(members, "_derivatives", lambda *args: passes.append(1) or sums(*args))
    model = fit_logistic_regression(rows, ["a", "b"], "y", c=2.0)
    assert len(passes) <= 25

    # At the optimum the gradient of 2 * sum(log loss) + 0.5 * ||W||^2 is zero.
    design = np.column_stack([x, np.ones(len(x))])
    p = np.exp(design @ model.weights.T)
    p /= p.sum(axis=1, keepdims=True)
    gradient = 2 * (p - np.eye(3)[y]).T @ design
    gradient[:, :2] += model.coefficients
    assert np.abs(gradient).max() < 1e-4
    assert sum(value for _, term, value in model.table() if term == "intercept") == pytest.approx(0, abs=1e-9)


def test_saved_logistic_model_scores_as_before(spark, labelled, tmp_path):
    model = LogisticModel(["a", "b"], np.array([[1.5, -2.0, 0.25], [0.0, 0.5, -1.0]]))
    model.save(spark, str(tmp_path / "logistic"))
    loaded = LogisticModel.load(spark, str(tmp_path / "logistic"))
    assert np.array_equal(loaded.weights, model.weights)
    row = loaded.transform(labelled[2]).first()
    margins = model.weights @ [row["a"], row["b"], 1.0]
    assert row["probability"] == pytest.approx(np.exp(margins) / np.exp(margins).sum())


def test_missing_feature_values_are_refused(spark):
    rows = spark.createDataFrame([(1.0, 0), (None, 1)], "a double, y int")
    with pytest.raises(Exception, match="null or NaN"):
        fit_logistic_regression(rows, ["a"], "y")
