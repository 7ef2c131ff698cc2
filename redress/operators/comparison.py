"""Comparisons that explain the figures: what drives a change in volume, and how companies do among their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.numbers import percent
from redress.operators.monitoring import MIN_COMPANY_COMPLAINTS
from redress.operators.risk import RECENT_DAYS
from redress.schema import CLOSED_RESPONSES

DIMENSIONS = ["product", "issue", "company", "state"]
DRIVERS = 25


def in_recent_period(day: Column, newest: Column) -> Column:
    """Whether ``day`` is one of the 90 days that end with ``newest``."""
    return day > F.date_sub(newest, RECENT_DAYS)


def in_prior_period(day: Column, newest: Column) -> Column:
    """Whether ``day`` is one of the 90 days before the recent period."""
    return (day > F.date_sub(newest, 2 * RECENT_DAYS)) & (day <= F.date_sub(newest, RECENT_DAYS))


def volume_drivers(e: DataFrame, k: int = DRIVERS) -> DataFrame:
    """The ``k`` groups with the largest change in volume, for every combination of product, issue, company and state.

    Compares the last two 90-day periods. ``growth_points`` is a group's share
    in the growth of the whole volume, so the groups of one combination add up
    to it. A missing value is a value; columns outside a combination are NULL.
    """
    daily = e.groupBy(*DIMENSIONS, "date_received").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    newest, day = daily.select(F.max("date_received")).scalar(), F.col("date_received")
    recent, prior = (F.when(held(day, newest), F.col("n")).otherwise(F.lit(0)) for held in (in_recent_period, in_prior_period))
    counts = daily.where(in_recent_period(day, newest) | in_prior_period(day, newest)).groupBy(*DIMENSIONS).agg(
        F.sum(recent).alias("recent"), F.sum(prior).alias("prior")
    ).checkpoint()
    before = counts.select(F.sum("prior")).scalar()
    groups = counts.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("dimensions"),
        F.sum("recent").alias("recent_90d"),
        F.sum("prior").alias("prior_90d"),
    )
    groups = groups.withColumn("change", F.col("recent_90d") - F.col("prior_90d")).where("dimensions <> '' AND change <> 0")
    # Spark keeps the first k of each combination within every task before it shuffles them.
    order = Window.partitionBy("dimensions").orderBy(F.abs("change").desc(), *DIMENSIONS)
    found = groups.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return found.select(
        "dimensions", "position", *DIMENSIONS, "recent_90d", "prior_90d", "change", percent(F.col("change"), before).alias("growth_points")
    )


def peer_comparison(e: DataFrame, min_complaints: int = MIN_COMPANY_COMPLAINTS) -> DataFrame:
    """Each company's untimely and relief rates beside those that its mix of products and issues leads one to expect.

    Expected is the mean, over the company's complaints, of the rate among all
    complaints with the same product and issue. A ratio above 1 is a rate
    above that of the company's peers.
    """
    response = F.col("company_response")
    relief = [r for r, v in CLOSED_RESPONSES.items() if v == 1]
    own = e.groupBy("company", "product", "issue").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("is_timely") == 0).alias("untimely"),
        F.count_if(response.isin(list(CLOSED_RESPONSES))).alias("closed"),
        F.count_if(response.isin(relief)).alias("relieved"),
    ).checkpoint()
    sums = ["complaints", "untimely", "closed", "relieved"]
    peers = own.groupBy(F.col("product").alias("of_product"), F.col("issue").alias("of_issue")).agg(*[F.sum(c).alias(f"all_{c}") for c in sums])
    joined = own.join(peers, (F.col("product") == F.col("of_product")) & F.col("issue").eqNullSafe(F.col("of_issue")))

    def expected(whole: str, part: str) -> Column:
        """How many complaints would count if the company were like its peers."""
        return F.sum(F.when(F.col(whole) > 0, F.col(whole) * F.col(f"all_{part}") / F.col(f"all_{whole}")).otherwise(F.lit(0.0)))

    companies = joined.groupBy("company").agg(
        *[F.sum(c).alias(c) for c in sums],
        expected("complaints", "untimely").alias("expected_untimely"),
        expected("closed", "relieved").alias("expected_relieved"),
    ).where(F.col("complaints") >= min_complaints)

    def rates(name: str, part: str, whole: str) -> list[Column]:
        rate, peer = (F.when(F.col(whole) > 0, F.col(c) / F.col(whole)) for c in (part, f"expected_{part}"))
        return [rate.alias(f"{name}_rate"), peer.alias(f"expected_{name}_rate"), F.when(peer > 0, rate / peer).alias(f"{name}_ratio")]

    return companies.select("company", "complaints", *rates("untimely", "untimely", "complaints"), *rates("relief", "relieved", "closed"))
