import pytest

TRUE = ["0", "0", "1", "1", "2"]
PRED = ["0", "1", "1", "1", "1"]


@pytest.fixture
def preds(spark):
    return spark.createDataFrame(list(zip(TRUE, PRED)), "true_label string, predicted_label string")


def test_evaluation_adds_accuracy_row(spark):
    from tickerforge.plans.training import evaluate_predictions

    preds = spark.createDataFrame([("Buy", "Buy"), ("Buy", "Hold"), ("Hold", "Hold")],
                                  "true_label string, predicted_label string")
    ev = evaluate_predictions(preds)
    rep = {r.class_name: r for r in ev["report"].collect()}
    assert rep["accuracy"].precision == pytest.approx(2 / 3) and rep["accuracy"].support == 3
    assert rep["Buy"].recall == 0.5 and rep["Hold"].precision == 0.5
    assert sum(r.n_rows for r in ev["confusion"].collect()) == 3
