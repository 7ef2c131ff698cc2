"""Model rows and the preprocessing state learned from training rows.

Everything here is an aggregation over (feature, value) pairs: the eight
intake columns are unpivoted into long form and counted with partial
aggregation, so a dominant product or company costs no more than any other
value. Only the learned state (fill values and vocabulary, one row per
distinct training value) is small enough to be kept with the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.numbers import round_ratio
from redress.functions.text import null_if_missing
from redress.schema import CLOSED_RESPONSES, FEATURES, LABEL

MIN_FREQUENCY = 20
RARE_SUFFIX = "infrequent"


def label_relief(e: DataFrame, *more: str) -> DataFrame:
    """Closed complaints with the eight intake features, ``received_relief`` and ``more`` columns.

    Only the three exact closing responses are kept. Features that are empty
    or a missing-value token are NULL, as when the model reads the export.
    """
    closed = e.filter(F.col("company_response").isin(list(CLOSED_RESPONSES)))
    relief = [r for r, v in CLOSED_RESPONSES.items() if v == 1]
    return intake_features(closed, F.col("company_response").isin(relief).cast("int").alias(LABEL), *[F.col(c) for c in more])


def intake_features(rows: DataFrame, *more: Column) -> DataFrame:
    """The complaint number and the eight intake features as the model reads them, then ``more`` columns."""
    return rows.select("complaint_id", *[null_if_missing(F.col(f)).alias(f) for f in FEATURES], *more)


def class_balance(rows: DataFrame) -> DataFrame:
    """One row: rows, classes (distinct labels) and positive_rate (4 places; NULL if empty)."""
    g = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(LABEL).cast("int").alias("classes"),
        F.sum(LABEL).alias("positives"),
    )
    return g.select("rows", "classes", round_ratio(F.col("positives"), F.col("rows"), 4).alias("positive_rate"))


def require_two_classes(rows: DataFrame) -> None:
    """Fail unless both outcomes occur: a classifier needs two classes."""
    classes = rows.agg(F.countDistinct(LABEL)).first()[0]
    if classes < 2:
        raise ValueError(f"the model rows hold {classes} class(es); training needs both outcomes")


def holdout_by_id(rows: DataFrame) -> DataFrame:
    """A fixed split: complaint numbers divisible by five are the test rows."""
    test = F.pmod(F.col("complaint_id"), F.lit(5)) == 0
    return rows.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def _long_form(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
        ).alias("kv")
    ).select("kv.feature", "kv.value")


def _feature_list(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return spark.createDataFrame([(i, f) for i, f in enumerate(FEATURES)], "feature_order int, feature string")


def fit_fill_values(train: DataFrame) -> DataFrame:
    """Per feature, the non-NULL value held by the most training rows (ties: smallest value).

    ``fill_value`` is NULL when the feature is NULL in every training row; such
    a feature is not used by the model.
    """
    counts = _long_form(train).filter(F.col("value").isNotNull()).groupBy("feature", "value").count()
    best = F.row_number().over(Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").asc()))
    modes = counts.withColumn("r", best).filter(F.col("r") == 1).select("feature", F.col("value").alias("fill_value"))
    return _feature_list(train).join(modes, on="feature", how="left").orderBy("feature_order").select(
        "feature", "fill_value"
    )


def fill_missing(rows: DataFrame, fills: dict[str, str | None]) -> DataFrame:
    """Replace NULL features by their fill values (features without one stay NULL)."""
    return rows.withColumns(
        {f: F.coalesce(F.col(f), F.lit(v)) for f, v in fills.items() if v is not None}
    )


def fit_vocabulary(train_filled: DataFrame, used: list[str], min_frequency: int = MIN_FREQUENCY) -> DataFrame:
    """Per (feature, value) of the filled training rows: train_rows and its indicator name.

    Values with at least ``min_frequency`` rows get ``<feature>_<value>``; the
    rest share ``<feature>_infrequent``. No level is dropped.
    """
    counts = (
        _long_form(train_filled)
        .filter(F.col("feature").isin(used) & F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("train_rows"))
    )
    indicator = F.when(
        F.col("train_rows") >= min_frequency, F.concat_ws("_", F.col("feature"), F.col("value"))
    ).otherwise(F.concat_ws("_", F.col("feature"), F.lit(RARE_SUFFIX)))
    return counts.withColumn("indicator", indicator)


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: training rows / (2 * rows of the class), per label present."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("train_rows"))
    total = F.sum("train_rows").over(Window.partitionBy())
    return counts.withColumn("weight", total / (F.lit(2.0) * F.col("train_rows"))).orderBy(LABEL)


def value_shares(training: DataFrame, new: DataFrame) -> DataFrame:
    """Rows and shares of each feature value in two sets of model rows; NULL is a value like others."""
    both = _long_form(training).withColumn("new", F.lit(0)).unionByName(_long_form(new).withColumn("new", F.lit(1)))
    counts = both.groupBy("feature", "value").agg(F.count_if(F.col("new") == 0).alias("training_rows"), F.count_if(F.col("new") == 1).alias("new_rows"))
    totals = counts.groupBy("feature").agg(F.sum("training_rows").alias("training_total"), F.sum("new_rows").alias("new_total"))
    return counts.join(F.broadcast(totals), "feature").withColumns(
        {
            "training_share": F.when(F.col("training_total") > 0, F.col("training_rows") / F.col("training_total")),
            "new_share": F.when(F.col("new_total") > 0, F.col("new_rows") / F.col("new_total")),
        }
    )


def feature_drift(shares: DataFrame) -> DataFrame:
    """Per feature, how far two sets of rows lie apart: 0 for the same mix of values, 1 for none in common.

    ``unseen_share`` is the share of new rows with a value that no training row
    has. Both are NULL when either set is empty. The differences are summed as
    whole numbers, so the order of the rows changes nothing.
    """
    t, n, t_all, n_all = (F.col(c).cast("decimal(18,0)") for c in ("training_rows", "new_rows", "training_total", "new_total"))
    unseen = F.when(F.col("value").isNotNull() & (F.col("training_rows") == 0), F.col("new_rows")).otherwise(F.lit(0))
    sums = shares.groupBy("feature").agg(
        F.sum("training_rows").alias("training_rows"),
        F.sum("new_rows").alias("new_rows"),
        F.sum(F.abs(t * n_all - n * t_all).cast("decimal(38,0)")).alias("apart"),
        F.sum(unseen).alias("unseen"),
    )
    found = _feature_list(shares).join(sums, "feature", "left")
    t_all, n_all = (F.coalesce(c, F.lit(0)) for c in ("training_rows", "new_rows"))
    filled = (t_all > 0) & (n_all > 0)
    return found.select(
        "feature",
        t_all.alias("training_rows"),
        n_all.alias("new_rows"),
        F.when(filled, F.col("apart").cast("double") / (F.lit(2.0) * t_all * n_all)).alias("drift"),
        F.when(filled, F.col("unseen") / n_all).alias("unseen_share"),
    )
