"""Model rows, learned preprocessing, the classifier and its metrics."""

from __future__ import annotations

import numpy as np
import pytest
from rows import clean_rows

from redress.operators import features, metrics
from redress.plans import modeling
from redress.schema import FEATURES, LABEL


def test_label_relief_keeps_exact_closing_responses(spark):
    # Made-up complaints, one per company response.
    responses = ["Closed with explanation", "Closed with monetary relief", "Closed with non-monetary relief",
                 "closed with MONETARY relief", "Closed", "In progress", None]
    e = clean_rows(spark, [dict(complaint_id=i, company_response=r, product="P", company="C", state="N/A", tags="")
                           for i, r in enumerate(responses)])
    got = {r.complaint_id: r for r in features.label_relief(e).collect()}
    assert {i: r.received_relief for i, r in got.items()} == {0: 0, 1: 1, 2: 1}
    assert got[0].state is None and got[0].tags is None


def test_one_class_cannot_train(spark):
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "complaint_id long, product string, received_relief int")
    assert features.class_balance(rows).first().classes == 1
    with pytest.raises(ValueError):
        features.require_two_classes(rows)


def _rows(spark, values, labels):
    data = [(i, *v, y) for i, (v, y) in enumerate(zip(values, labels))]
    schema = "complaint_id long, " + ", ".join(f"{f} string" for f in FEATURES) + f", {LABEL} int"
    return spark.createDataFrame(data, schema)


def test_mode_ties_and_vocabulary_pooling(spark):
    none = [None] * 7
    values = [("a", *none)] * 20 + [("b", *none)] * 20 + [("c", *none)] * 19 + [(None, *none)] * 2
    labels = [i % 2 for i in range(len(values))]
    train = _rows(spark, values, labels)
    fills = {r.feature: r.fill_value for r in features.fit_fill_values(train).collect()}
    assert fills["product"] == "a" and fills["company"] is None
    vocab = {r.value: (r.train_rows, r.indicator)
             for r in features.fit_vocabulary(features.fill_missing(train, fills), ["product"]).collect()}
    assert vocab == {"a": (22, "product_a"), "b": (20, "product_b"), "c": (19, "product_infrequent")}


def test_balanced_weights(spark):
    train = _rows(spark, [("a",) + (None,) * 7] * 4, [1, 0, 0, 0])
    got = {r[LABEL]: r.weight for r in features.class_weights(train).collect()}
    assert got == {0: 4 / 6, 1: 2.0}


def _newton(X, y):
    n, d = X.shape
    n1 = y.sum()
    v = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    Xb = np.hstack([X, np.ones((n, 1))])
    reg = np.r_[np.ones(d), 0.0]
    theta = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(Xb @ theta)))
        g = Xb.T @ (v * (p - y)) + reg * theta
        H = (Xb * (v * p * (1 - p))[:, None]).T @ Xb + np.diag(reg)
        step = np.linalg.solve(H, g)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


@pytest.fixture(scope="module")
def small_problem(spark):
    """Made-up model rows: invented companies and channels with a learnable relief rate."""
    rng = np.random.default_rng(5)
    companies = [f"co{i}" for i in range(6)] + ["rare1", "rare2"]
    values, labels = [], []
    for i in range(600):
        c = companies[rng.integers(0, 6)] if i % 50 else companies[6 + (i // 50) % 2]
        via = ["Web", "Phone"][rng.integers(0, 2)]
        p = 0.2 + 0.1 * companies.index(c) % 0.7 + (0.2 if via == "Phone" else 0.0)
        values.append(("P", None, None, None, c, None, via, None))
        labels.append(int(rng.random() < min(p, 0.95)))
    return _rows(spark, values, labels)


def test_roundtrip_prepares_the_model_rows_once(spark, small_problem, monkeypatch):
    read = []
    monkeypatch.setattr(modeling, "_model_rows", lambda session, data_dir: read.append(data_dir) or small_problem)
    found = modeling.relief_model_roundtrip(spark, "made-up").collect()
    assert read == ["made-up"] and sorted(r.complaint_id for r in found) == list(range(0, 600, 5))


def _confusion(spark, tp, fp, fn, tn):
    return spark.createDataFrame([(tp, fp, fn, tn)], "tp long, fp long, fn long, tn long")


def test_published_confusion_matrix(spark):
    counts = _confusion(spark, 10716, 7914, 1090, 10280)
    m = metrics.binary_metrics(counts).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.6999, 0.5752, 0.9077, 0.7042)
    report = {r.label: r for r in metrics.classification_report(counts).collect()}
    assert report["0"].precision == pytest.approx(0.9041336851363236, abs=1e-15)
    assert report["0"].recall == pytest.approx(0.5650214356381225, abs=1e-15)
    assert report["weighted avg"].precision == pytest.approx(0.7746878225462661, abs=1e-15)
    assert report["accuracy"].support == report["accuracy"].precision


def test_no_positive_predictions(spark):
    m = metrics.binary_metrics(_confusion(spark, 0, 0, 5, 5)).first()
    assert (m.precision, m.f1) == (0.0, 0.0)


def test_roc_auc_is_exact_with_ties(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 6, 300) / 5.0
    labels = (rng.random(300) < 0.3 + scores / 3).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], f"score double, {LABEL} int")
    pos, neg = scores[labels == 1], scores[labels == 0]
    pairs = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    got = metrics.roc_auc(df, "score").first().roc_auc
    assert got == pytest.approx(round(pairs, 4), abs=1e-12)
    flipped = metrics.roc_auc(df.selectExpr("-score AS score", LABEL), "score").first().roc_auc
    assert flipped == pytest.approx(round(1 - pairs, 4), abs=1e-12)
