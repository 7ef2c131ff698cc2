"""Report jobs over the analysis table (eligible complaints of the bulk extract)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import reports, risk
from redress.plans.cleaning import eligible_complaints
from redress.session import fresh_dir, stored
from redress.sources import exports

DASHBOARD_PRODUCTS = ["Credit card or charge card", "Home loan", "Collections on a debt"]
DASHBOARD_STATES = ["CA", "TX", "NY", "FL"]
DASHBOARD_DATES = ("2025-01-01", "2025-12-31")


def monthly_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_product_trends(eligible_complaints(spark, data_dir))


def monthly_product_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_product_timeliness(eligible_complaints(spark, data_dir))


def company_response_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_response_scorecard(eligible_complaints(spark, data_dir))


def company_routing_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_routing_scorecard(eligible_complaints(spark, data_dir))


def state_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_product_mix(eligible_complaints(spark, data_dir))


def complaint_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.complaint_overview(eligible_complaints(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_volume(eligible_complaints(spark, data_dir))


def top_issues_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_issues_per_product(eligible_complaints(spark, data_dir))


def attach_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.window_bounds(eligible_complaints(spark, data_dir))


def issue_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.issue_period_counts(eligible_complaints(spark, data_dir))


def issue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.issue_growth(risk.period_counts(eligible_complaints(spark, data_dir)))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_score(risk.period_counts(eligible_complaints(spark, data_dir)))


def _risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.emerging_risks(risk.risk_score(risk.period_counts(eligible_complaints(spark, data_dir))))


def risk_order() -> list[Column]:
    """Report order: highest score first, then product and issue, missing ones first."""
    return [F.col("risk_score").desc(), F.col("product").asc_nulls_first(), F.col("issue").asc_nulls_first()]


def emerging_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: the 25 product-issue pairs with the highest emerging-risk scores, also exported as CSV."""
    report = stored(_risk_report(spark, data_dir), "risk-report").orderBy(*risk_order())
    exports.write_report_csv(report, fresh_dir(spark, "emerging-risks"), risk_order())
    return report


def leading_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.leading_risks(_risk_report(spark, data_dir))


def risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.with_risk_label(_risk_report(spark, data_dir)).select("product", "issue", "risk_label")


def short_product_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.short_product_labels(eligible_complaints(spark, data_dir))


def leading_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leading_products(eligible_complaints(spark, data_dir))


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's filtered view with its default filter choice."""
    return reports.filter_view(
        eligible_complaints(spark, data_dir), DASHBOARD_PRODUCTS, DASHBOARD_STATES, DASHBOARD_DATES
    )


def filter_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_view(spark, data_dir).select("complaint_id", "date_received", "product", "state")


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.view_kpis(dashboard_view(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_options(eligible_complaints(spark, data_dir))


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.date_extent(eligible_complaints(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(eligible_complaints(spark, data_dir))


def top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_issues(eligible_complaints(spark, data_dir))


def view_company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.view_company_scorecard(eligible_complaints(spark, data_dir))
