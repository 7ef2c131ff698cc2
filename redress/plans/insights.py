"""Jobs that explain the reports: what drives the volume, how companies compare, and what narratives have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redress.operators import comparison, narratives, updates
from redress.plans.cleaning import clean_complaints, eligible_complaints
from redress.plans.updates import clean_update_batches


def volume_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products, issues, companies and states, alone and combined, behind the change in volume."""
    return comparison.volume_drivers(eligible_complaints(spark, data_dir))


def company_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's untimely and relief rates beside those of others with the same business."""
    return comparison.peer_comparison(eligible_complaints(spark, data_dir))


def issue_form_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each issue's volume comes from letters that many complaints share word for word."""
    return narratives.form_letters(eligible_complaints(spark, data_dir))


def route_new_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product that each newly delivered narrative speaks of, to find misfiled complaints."""
    known = clean_complaints(spark, data_dir).select("complaint_id")
    new = updates.new_complaints(clean_update_batches(spark, data_dir), known)
    return narratives.suggest_products(eligible_complaints(spark, data_dir), new)
