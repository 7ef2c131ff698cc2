"""Grouped reports over the analysis table: trends, scorecards, mixes and views.

Every report is one partial + final hash aggregation on its group keys, so
skewed products or companies are absorbed map-side; windows only ever run on
already-aggregated rows. Percentages are exact integer ratios rounded half
away from zero (see :mod:`redress.functions.numbers`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.numbers import percent, round_ratio
from redress.functions.text import short_product_label
from redress.sources.store import months_between_filter




def _rows():
    return F.count(F.lit(1)).alias("complaints")


def monthly_product_trends(e: DataFrame) -> DataFrame:
    """Volume and untimely share per (year_month, product); months are not filled."""
    g = e.groupBy("year_month", "product").agg(_rows(), F.sum(F.lit(1) - F.col("is_timely")).alias("untimely"))
    return g.select(
        "year_month", "product", "complaints", percent(F.col("untimely"), F.col("complaints")).alias("untimely_pct")
    ).orderBy("year_month", F.col("complaints").desc(), F.col("product").asc_nulls_first())


def monthly_product_timeliness(e: DataFrame) -> DataFrame:
    """Volume and timely share per (year_month, product)."""
    g = e.groupBy("year_month", "product").agg(_rows(), F.sum("is_timely").alias("timely"))
    return g.select(
        "year_month",
        "product",
        "complaints",
        percent(F.col("timely"), F.col("complaints")).alias("timely_response_pct"),
    ).orderBy("year_month", F.col("complaints").desc(), F.col("product").asc_nulls_first())


def company_response_scorecard(e: DataFrame, min_rows: int = 100) -> DataFrame:
    """Companies with at least ``min_rows`` rows: volume, timely share, routing days, narrative share."""
    g = e.groupBy("company").agg(
        _rows(),
        F.sum("is_timely").alias("timely"),
        F.sum("response_days").alias("days"),
        F.count("response_days").alias("routed"),
        F.sum("has_narrative").alias("narratives"),
    )
    return (
        g.filter(F.col("complaints") >= min_rows)
        .select(
            "company",
            "complaints",
            percent(F.col("timely"), F.col("complaints")).alias("timely_pct"),
            round_ratio(F.col("days"), F.col("routed"), 2).alias("avg_days_to_route"),
            percent(F.col("narratives"), F.col("complaints")).alias("narrative_pct"),
        )
        .orderBy(F.col("complaints").desc(), F.col("company").asc())
    )


def company_routing_scorecard(e: DataFrame, min_rows: int = 100) -> DataFrame:
    """The scorecard of the reusable SQL queries: volume, timely share and routing days."""
    return company_response_scorecard(e, min_rows).select(
        "company",
        "complaints",
        F.col("timely_pct").alias("timely_response_pct"),
        F.col("avg_days_to_route").alias("average_days_to_route"),
    )


def state_product_mix(e: DataFrame) -> DataFrame:
    """Counts per (state, product) for rows with a known state, values as stored."""
    return (
        e.filter(F.col("state").isNotNull())
        .groupBy("state", "product")
        .agg(_rows())
        .orderBy(F.col("complaints").desc(), "state", "product")
    )


def complaint_overview(e: DataFrame) -> DataFrame:
    """One row: volume, exact distinct companies and products, two shares, date extent."""
    g = e.agg(
        _rows(),
        F.countDistinct("company").alias("companies"),
        F.countDistinct("product").alias("products"),
        F.sum("is_timely").alias("timely"),
        F.sum("has_narrative").alias("narratives"),
        F.min("date_received").alias("min_date"),
        F.max("date_received").alias("max_date"),
    )
    return g.select(
        "complaints",
        "companies",
        "products",
        percent(F.col("timely"), F.col("complaints")).alias("timely_pct"),
        percent(F.col("narratives"), F.col("complaints")).alias("narrative_pct"),
        "min_date",
        "max_date",
    )


def monthly_volume(e: DataFrame) -> DataFrame:
    """Rows per year_month in month order; empty months are not filled."""
    return e.groupBy("year_month").agg(_rows()).orderBy("year_month")


def top_issues_per_product(e: DataFrame, k: int = 5) -> DataFrame:
    """Per product, the issues in the top ``k`` dense ranks by count (NULL issue included)."""
    counts = e.groupBy("product", "issue").agg(_rows())
    rank = F.dense_rank().over(Window.partitionBy("product").orderBy(F.col("complaints").desc()))
    return (
        counts.withColumn("issue_rank", rank)
        .filter(F.col("issue_rank") <= k)
        .select("product", "issue", "complaints")
        .orderBy(F.col("product").asc_nulls_first(), F.col("complaints").desc(), F.col("issue").asc_nulls_first())
    )


def most_frequent(e: DataFrame, column: str, k: int, drop_null: bool = False) -> DataFrame:
    """The ``k`` most frequent values of ``column``, ties by value ascending (a top-k report)."""
    rows = e.filter(F.col(column).isNotNull()) if drop_null else e
    return (
        rows.groupBy(column)
        .agg(_rows())
        .orderBy(F.col("complaints").desc(), F.col(column).asc_nulls_first())
        .limit(k)
    )


def top_products(view: DataFrame, k: int = 12) -> DataFrame:
    return most_frequent(view, "product", k)


def top_issues(view: DataFrame, k: int = 12) -> DataFrame:
    """Most frequent known issues; unlike the per-product ranking, NULL is never a row."""
    return most_frequent(view, "issue", k, drop_null=True)


def leading_products(e: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` largest products, listed from smallest to largest for a bar chart."""
    return most_frequent(e, "product", k).orderBy(F.col("complaints").asc(), F.col("product").desc_nulls_last())


def view_company_scorecard(view: DataFrame, min_rows: int = 25, k: int = 25) -> DataFrame:
    """The ``k`` largest companies with at least ``min_rows`` rows and their timely share."""
    g = view.groupBy("company").agg(_rows(), F.sum("is_timely").alias("timely"))
    return (
        g.filter(F.col("complaints") >= min_rows)
        .select("company", "complaints", percent(F.col("timely"), F.col("complaints")).alias("timely_pct"))
        .orderBy(F.col("complaints").desc(), F.col("company").asc())
        .limit(k)
    )


def filter_view(
    e: DataFrame,
    products: Sequence[str] = (),
    states: Sequence[str] = (),
    date_range: Sequence[str | None] | None = None,
) -> DataFrame:
    """Rows matching the product list, the state list and an inclusive date range.

    An empty list, or a range missing either end, applies no filter on that
    column. Matching is exact, and a NULL state never matches a state list.
    """
    view = e
    if products:
        view = view.filter(F.col("product").isin(list(products)))
    if states:
        view = view.filter(F.col("state").isin(list(states)))
    if date_range is not None and len(date_range) == 2 and all(d is not None for d in date_range):
        start, end = date_range
        view = view.filter(F.col("date_received").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        if "year_month" in view.columns:
            view = view.filter(months_between_filter(start, end))
    return view


def view_kpis(view: DataFrame) -> DataFrame:
    """One row: complaints, companies, timely share (1 place) and products of a view."""
    g = view.agg(
        _rows(),
        F.countDistinct("company").alias("companies"),
        F.sum("is_timely").alias("timely"),
        F.countDistinct("product").alias("products"),
    )
    return g.select(
        "complaints", "companies", percent(F.col("timely"), F.col("complaints"), 1).alias("timely_pct"), "products"
    )


def filter_options(e: DataFrame, fields: Sequence[str] = ("product", "state")) -> DataFrame:
    """Distinct non-NULL values per filter field, numbered in code-point order."""
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), F.col(field).alias("value")) for field in fields])
    options = e.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
    position = F.row_number().over(Window.partitionBy("field").orderBy("value")).cast("int")
    return options.withColumn("position", position).orderBy("field", "position")


def date_extent(e: DataFrame) -> DataFrame:
    """One row: the earliest and latest date_received (NULL for an empty table)."""
    return e.agg(F.min("date_received").alias("min_date"), F.max("date_received").alias("max_date"))


def short_product_labels(e: DataFrame) -> DataFrame:
    """Each distinct product with its chart label."""
    return e.select("product").distinct().withColumn("short_label", short_product_label(F.col("product")))
