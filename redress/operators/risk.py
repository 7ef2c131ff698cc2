"""Emerging-risk monitoring: two adjacent 90-day periods and a 0-100 score.

Periods are anchored on the newest receipt date in the table, not today:
recent = [D-89, D], prior = [D-179, D-90], both inclusive. Rows are first
pre-aggregated per (product, issue, day), so everything after the first
partial aggregation works on a table bounded by groups x days. The anchor date
and the largest recent volume are scalar subqueries, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.numbers import percent, round_score
from redress.functions.text import risk_label
from redress.schema import DEFAULT_START_DATE

RECENT_DAYS = 90
MIN_RECENT = 25
GROWTH_FLOOR = 10
GROWTH_CAP = 2.0
UNTIMELY_SATURATION = 0.05
VOLUME_WEIGHT, GROWTH_WEIGHT, UNTIMELY_WEIGHT = 50.0, 30.0, 20.0

RISK_COLUMNS = ["product", "issue", "recent_90d", "prior_90d", "growth_pct", "untimely_pct", "risk_score"]


def _tie_order():
    return [F.col("product").asc_nulls_first(), F.col("issue").asc_nulls_first()]


def window_bounds(e: DataFrame) -> DataFrame:
    """One row: latest_date and the recent/prior period limits derived from it."""
    latest = F.max("date_received")
    return e.agg(latest.alias("latest_date")).select(
        "latest_date",
        F.date_sub("latest_date", RECENT_DAYS - 1).alias("recent_start"),
        F.date_sub("latest_date", 2 * RECENT_DAYS - 1).alias("prior_start"),
        F.date_sub("latest_date", RECENT_DAYS).alias("prior_end"),
    )


def period_counts(e: DataFrame) -> DataFrame:
    """Per (product, issue): recent_90d, prior_90d and recent_untimely, the untimely recent rows.

    Every group present in the table appears, also with zero counts; a NULL
    issue is a group. The daily pre-aggregate (bounded by groups x days) is
    checkpointed when this is called, so the anchor date, the counts and any
    later scoring read it instead of recomputing the table.
    """
    daily = e.groupBy("product", "issue", "date_received").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.lit(1) - F.col("is_timely")).alias("untimely"),
    ).checkpoint()
    latest = daily.select(F.max("date_received")).scalar()
    day = F.col("date_received")
    recent = day >= F.date_sub(latest, RECENT_DAYS - 1)
    prior = day.between(F.date_sub(latest, 2 * RECENT_DAYS - 1), F.date_sub(latest, RECENT_DAYS))
    zero = F.lit(0).cast("long")
    counts = daily.groupBy("product", "issue").agg(
        F.sum(F.when(recent, F.col("n")).otherwise(zero)).alias("recent_90d"),
        F.sum(F.when(prior, F.col("n")).otherwise(zero)).alias("prior_90d"),
        F.sum(F.when(recent, F.col("untimely")).otherwise(zero)).alias("recent_untimely"),
    )
    return counts


def issue_period_counts(e: DataFrame) -> DataFrame:
    """Per (product, issue): rows in each period and the recent untimely share.

    ``recent_untimely_rate`` is unrounded and NULL without recent rows.
    """
    return period_counts(e).select(
        "product",
        "issue",
        "recent_90d",
        "prior_90d",
        _untimely_rate().alias("recent_untimely_rate"),
    )


def _untimely_rate():
    return F.when(F.col("recent_90d") > 0, F.col("recent_untimely") / F.col("recent_90d"))


def _growth(counts: DataFrame) -> DataFrame:
    return counts.withColumn("growth_floor", F.greatest(F.col("prior_90d"), F.lit(GROWTH_FLOOR)))


def issue_growth(counts: DataFrame, min_recent: int = MIN_RECENT) -> DataFrame:
    """Growth of recent over prior volume, for groups with at least ``min_recent`` recent rows."""
    grown = _growth(counts.filter(F.col("recent_90d") >= min_recent))
    return grown.select(
        "product",
        "issue",
        "recent_90d",
        "prior_90d",
        percent(F.col("recent_90d") - F.col("prior_90d"), F.col("growth_floor"), 1).alias("growth_pct"),
    ).orderBy(F.col("growth_pct").desc(), *_tie_order())


def risk_score(counts: DataFrame, min_recent: int = MIN_RECENT) -> DataFrame:
    """Score :func:`period_counts` groups with at least ``min_recent`` recent rows from 0 to 100.

    50 * r / max(M, 1) + 30 * clamp(g, 0, 2) / 2 + 20 * min(u / 0.05, 1), where
    M is the largest r among scored groups, g = (r - p) / max(p, 10) and u the
    recent untimely share, all unrounded; the score is rounded to one place.
    """
    scored = _growth(counts.filter(F.col("recent_90d") >= min_recent))
    return _scored(scored, scored.select(F.max("recent_90d")).scalar())


def _scored(counts: DataFrame, largest: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The report's columns for groups with their growth floor, after the columns to ``keep``."""
    r, p = F.col("recent_90d"), F.col("prior_90d")
    g = (r - p) / F.col("growth_floor")
    u = F.coalesce(_untimely_rate(), F.lit(0.0))
    score = (
        F.lit(VOLUME_WEIGHT) * r / F.greatest(largest, F.lit(1))
        + F.lit(GROWTH_WEIGHT) * F.least(F.greatest(g, F.lit(0.0)), F.lit(GROWTH_CAP)) / F.lit(GROWTH_CAP)
        + F.lit(UNTIMELY_WEIGHT) * F.least(u / F.lit(UNTIMELY_SATURATION), F.lit(1.0))
    )
    return counts.select(
        *keep,
        "product",
        "issue",
        "recent_90d",
        "prior_90d",
        percent(r - p, F.col("growth_floor"), 1).alias("growth_pct"),
        percent(F.col("recent_untimely"), r, 2).alias("untimely_pct"),
        round_score(score).alias("risk_score"),
    )


def scores_at_month_ends(e: DataFrame, start_date: str = DEFAULT_START_DATE, min_recent: int = MIN_RECENT) -> DataFrame:
    """The risk report as it stood at each past month end, with the complaints of the 90 days after it.

    A month end counts when both periods before it lie after ``start_date`` and
    the 90 days after it are over. Each day's count goes to every month end
    whose periods hold it, at most ten, so one pass scores all of them.
    """
    daily = e.groupBy("product", "issue", "date_received").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.lit(1) - F.col("is_timely")).alias("untimely")
    ).checkpoint()
    newest = daily.select(F.max("date_received")).scalar()
    day = F.col("date_received")
    months = F.sequence(F.trunc(F.date_sub(day, RECENT_DAYS), "month"), F.date_add(day, 2 * RECENT_DAYS - 1), F.expr("INTERVAL 1 MONTH"))
    spread = daily.select("*", F.explode(months).alias("month")).withColumn("as_of", F.last_day("month"))
    spread = spread.where(
        (F.date_sub("as_of", 2 * RECENT_DAYS - 1) >= F.lit(start_date).cast("date")) & (F.date_add("as_of", RECENT_DAYS) <= newest)
    )
    age = F.datediff("as_of", day)
    zero = F.lit(0).cast("long")

    def total(column: str, first: int, last: int) -> Column:
        return F.sum(F.when(age.between(first, last), F.col(column)).otherwise(zero))

    counts = spread.groupBy("as_of", "product", "issue").agg(
        total("n", 0, RECENT_DAYS - 1).alias("recent_90d"),
        total("n", RECENT_DAYS, 2 * RECENT_DAYS - 1).alias("prior_90d"),
        total("untimely", 0, RECENT_DAYS - 1).alias("recent_untimely"),
        total("n", -RECENT_DAYS, -1).alias("next_90d"),
    )
    # The windows hold one row per product and issue.
    month_end = Window.partitionBy("as_of")
    counts = _growth(counts.where(F.col("recent_90d") >= min_recent)).withColumn("largest", F.max("recent_90d").over(month_end))
    scored = _scored(counts, F.col("largest"), keep=["as_of", "next_90d"])
    position = F.row_number().over(month_end.orderBy(F.col("risk_score").desc(), *_tie_order()))
    return scored.select("as_of", "product", "issue", position.alias("position"), "recent_90d", "risk_score", "next_90d")


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which pairs entered, stayed in or left the risk report, with their positions and scores in both.

    Both reports are short. Grouping matches missing issues with each other, as no join would.
    """
    order = Window.orderBy(F.col("risk_score").desc(), *_tie_order())
    both = before.withColumn("report", F.lit("before")).withColumn("position", F.row_number().over(order)).unionByName(
        after.withColumn("report", F.lit("after")).withColumn("position", F.row_number().over(order))
    )

    def of(report: str, column: str) -> Column:
        return F.max(F.when(F.col("report") == report, F.col(column))).alias(f"{column.removeprefix('risk_')}_{report}")

    joined = both.groupBy("product", "issue").agg(*[of(report, column) for column in ("position", "risk_score") for report in ("before", "after")])
    change = F.when(F.col("position_before").isNull(), "entered").when(F.col("position_after").isNull(), "left").otherwise("stayed")
    return joined.withColumn("change", change)


def emerging_risks(scores: DataFrame, limit: int = 25) -> DataFrame:
    """The ``limit`` highest rounded scores; ties by product, then issue with NULL first."""
    return scores.orderBy(F.col("risk_score").desc(), *_tie_order()).limit(limit)


def leading_risks(risks: DataFrame, k: int = 7) -> DataFrame:
    """First ``k`` rows of the report, re-sorted so the largest score comes last."""
    top = risks.orderBy(F.col("risk_score").desc(), *_tie_order()).limit(k)
    return top.orderBy(
        F.col("risk_score").asc(), F.col("product").desc_nulls_last(), F.col("issue").desc_nulls_last()
    )


def with_risk_label(risks: DataFrame) -> DataFrame:
    """Add the chart label: product's first three words, an em dash, 30 issue characters."""
    return risks.withColumn("risk_label", risk_label(F.col("product"), F.col("issue")))
