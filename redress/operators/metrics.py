"""Holdout metrics from predictions and scores, as aggregations.

The confusion counts come from one aggregate. The ROC AUC is exact: with
scores grouped and ordered, it is the number of (positive, negative) pairs
ranked correctly plus half the tied pairs, over P * N, computed from
per-score counts and a distributed running sum of negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.numbers import round_ratio
from redress.operators.ordered import running_sum
from redress.schema import LABEL


def confusion(scored: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """One row: tp, fp, fn, tn for class 1."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    return scored.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )


def _ratio0(a, b, digits: int = 4):
    return F.coalesce(round_ratio(a, b, digits), F.lit(0.0))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall and f1 of class 1 (4 places; 0 on a zero divisor)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        _ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, tp + fn).alias("recall"),
        _ratio0(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def roc_auc(scored: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    """One row: exact area under the ROC curve, ties counted half, 4 places; NULL without both classes."""
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    return auc_of_counts(per_score, score)


def auc_of_counts(per_score: DataFrame, score: str) -> DataFrame:
    """The area from the numbers of positives ``pos`` and negatives ``neg`` at each score.

    Pairs are counted as DECIMAL(38,0): with billions of rows they exceed BIGINT.
    """
    cumulative = running_sum(per_score, [score], "neg", "neg_upto")
    pos, neg, upto = (F.col(c).cast("decimal(38,0)") for c in ("pos", "neg", "neg_upto"))
    below = (F.lit(2) * upto - neg).cast("decimal(38,0)")
    pairs = cumulative.agg(
        F.sum((pos * below).cast("decimal(38,0)")).alias("twice_u"), F.sum(pos).alias("p"), F.sum(neg).alias("n")
    )
    return pairs.select(round_ratio(F.col("twice_u"), F.lit(2) * F.col("p") * F.col("n"), 4).alias("roc_auc"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with unrounded values."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))

    def div(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    values = counts.select(
        p0.alias("p0"), r0.alias("r0"), s0.alias("s0"), p1.alias("p1"), r1.alias("r1"), s1.alias("s1"),
        div(tp + tn, total).alias("acc"), total.alias("total"),
    ).withColumns(
        {
            "f0": div(F.lit(2.0) * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
            "f1": div(F.lit(2.0) * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
        }
    )

    def weighted(a, b):
        return div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        ("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("acc")),
        ("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        ("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("total")),
    ]
    report = None
    for label, p, r, f, s in rows:
        row = values.select(
            F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1_score"),
            s.cast("double").alias("support"),
        )
        report = row if report is None else report.unionByName(row)
    return report
