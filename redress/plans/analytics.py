"""Analysis jobs: exported reports, the overview record, the preview and dashboard panels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.functions.text import short_product_label
from redress.operators import features, reports, risk
from redress.plans.cleaning import eligible_complaints
from redress.plans.dataset import refresh_table
from redress.plans.modeling import train_model
from redress.plans.reporting import DASHBOARD_DATES, DASHBOARD_PRODUCTS, DASHBOARD_STATES, risk_order
from redress.schema import LABEL
from redress.session import fresh_dir, stored
from redress.sources import exports
from redress.sources.store import read_current
from redress.sources.tables import complaint_rows

OVERVIEW_COLUMNS = ["complaints", "companies", "products", "timely_pct", "narrative_pct", "min_date", "max_date"]


def _report_orders() -> dict[str, list]:
    return {
        "monthly_product_trends": [F.col("year_month"), F.col("complaints").desc(), F.col("product").asc_nulls_first()],
        "company_response_scorecard": [F.col("complaints").desc(), F.col("company")],
        "state_product_mix": [F.col("complaints").desc(), F.col("state"), F.col("product")],
        "emerging_risks": risk_order(),
    }


def run_analytics(spark: SparkSession, table_root: str, output_dir: str) -> DataFrame:
    """Export the trend, scorecard, state-mix and risk reports and the overview record.

    Fails, writing nothing, when the stored complaints table does not exist.
    Each run writes new versions of the exports, so two runs leave identical current content.
    """
    e = read_current(spark, table_root)
    built = {
        "monthly_product_trends": reports.monthly_product_trends(e),
        "company_response_scorecard": reports.company_response_scorecard(e),
        "state_product_mix": reports.state_product_mix(e),
        "emerging_risks": risk.emerging_risks(risk.risk_score(risk.period_counts(e))),
    }
    for name, order in _report_orders().items():
        exports.write_report_csv(built[name], f"{output_dir}/{name}", order, single_file=name == "emerging_risks")
    overview = reports.complaint_overview(e)
    exports.write_summary_json(overview, f"{output_dir}/overview")
    return overview


def run_complaint_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the analysis table, run the analysis job over it and return the overview."""
    root = fresh_dir(spark, "analytics")
    refresh_table(eligible_complaints(spark, data_dir), f"{root}/complaints")
    return run_analytics(spark, f"{root}/complaints", f"{root}/outputs")


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the emerging-risk report as one headed CSV and read it back in order."""
    report = risk.emerging_risks(risk.risk_score(risk.period_counts(eligible_complaints(spark, data_dir))))
    root = fresh_dir(spark, "report")
    exports.write_report_csv(report, root, risk_order())
    return exports.read_report_csv(spark, root, report.schema)


def export_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview as one JSON record and read it back (dates as text)."""
    root = fresh_dir(spark, "overview")
    exports.write_summary_json(reports.complaint_overview(eligible_complaints(spark, data_dir)), root)
    schema = T.StructType(
        [
            T.StructField("complaints", T.LongType()),
            T.StructField("companies", T.LongType()),
            T.StructField("products", T.LongType()),
            T.StructField("timely_pct", T.DoubleType()),
            T.StructField("narrative_pct", T.DoubleType()),
            T.StructField("min_date", T.StringType()),
            T.StructField("max_date", T.StringType()),
        ]
    )
    return exports.read_summary_json(spark, root, schema).select(*OVERVIEW_COLUMNS)


MODEL_FIGURES = T.StructType(
    [T.StructField("test_rows", T.LongType()), T.StructField("roc_auc", T.DoubleType()), T.StructField("f1", T.DoubleType())]
)
PANEL_SCHEMA = "panel string, position int, item string, label string, value double"


def _panel(df: DataFrame, panel: str, item: str, value: str, order: Sequence, label=None) -> DataFrame:
    """Rows of a small panel (bounded by its report's limit) numbered in plot order."""
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.select(
        F.lit(panel).alias("panel"),
        position.alias("position"),
        F.col(item).cast("string").alias("item"),
        (label if label is not None else F.col(item).cast("string")).alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def _figures(panel: str, record: DataFrame, names: Sequence[str]) -> DataFrame:
    stacked = ", ".join(f"'{n}', CAST({n} AS DOUBLE)" for n in names)
    return record.selectExpr(f"stack({len(names)}, {stacked}) AS (item, value)").select(
        F.lit(panel).alias("panel"),
        F.lit(None).cast("int").alias("position"),
        "item",
        F.col("item").alias("label"),
        "value",
    )


def preview_panels(raw: DataFrame, e: DataFrame, model_metrics: DataFrame | None = None) -> DataFrame:
    """Long-form data behind the static preview, one row per plotted value.

    Panels: ``monthly_volume`` (complaints per month), ``leading_products``
    (seven largest products, smallest first, with short chart labels),
    ``leading_risks`` (first seven emerging risks, largest score last, with
    risk labels) and ``headline`` (rows scanned, companies, timely share and,
    when given, the relief model's ROC AUC).
    """
    monthly = _panel(reports.monthly_volume(e), "monthly_volume", "year_month", "complaints", [F.col("year_month")])
    products = reports.leading_products(e)
    leading_products = _panel(
        products, "leading_products", "product", "complaints",
        [F.col("complaints").asc(), F.col("product").desc_nulls_last()], short_product_label(F.col("product")),
    )
    risks = risk.with_risk_label(risk.leading_risks(risk.emerging_risks(risk.risk_score(risk.period_counts(e)))))
    risk_item = F.concat_ws(" / ", F.col("product"), F.coalesce(F.col("issue"), F.lit("")))
    leading = risks.withColumn("item", risk_item)
    leading_risks = _panel(
        leading, "leading_risks", "item", "risk_score",
        [F.col("risk_score").asc(), F.col("product").desc_nulls_last(), F.col("issue").desc_nulls_last()],
        F.col("risk_label"),
    )
    overview = reports.complaint_overview(e)
    headline = overview.select(
        raw.select(F.count(F.lit(1))).scalar().alias("rows_scanned"), "companies", "timely_pct"
    )
    names = ["rows_scanned", "companies", "timely_pct"]
    if model_metrics is not None:
        headline = headline.select("*", model_metrics.select("roc_auc").scalar().alias("roc_auc"))
        names.append("roc_auc")
    return monthly.unionByName(leading_products).unionByName(leading_risks).unionByName(
        _figures("headline", headline, names)
    )


def preview_panel_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview data over the analysis table, with the ROC AUC of a freshly trained model."""
    e = stored(eligible_complaints(spark, data_dir).drop("narrative"), "previewed")
    root = fresh_dir(spark, "preview")
    metrics = train_model(e, f"{root}/model", f"{root}/outputs")
    return preview_panels(complaint_rows(spark, data_dir), e, metrics)


def _measures(report: DataFrame, panel: str, names: Sequence[str], order: Sequence[Column] = (), label: Column | None = None) -> DataFrame:
    """One row per entry of a short report and measure in ``names``, with the entry's position and label."""
    position = F.row_number().over(Window.orderBy(*order)) if order else F.lit(1)
    entries = report.select(position.alias("position"), (F.lit(None) if label is None else label).cast("string").alias("label"), *names)
    stacked = ", ".join(f"'{n}', CAST({n} AS DOUBLE)" for n in names)
    rows = entries.selectExpr("position", "label", f"stack({len(names)}, {stacked}) AS (item, value)")
    return rows.select(F.lit(panel).alias("panel"), "position", "item", "label", "value")


def dashboard_panels(view: DataFrame, e: DataFrame) -> DataFrame:
    """Every dashboard panel for one filtered view of the analysis table ``e``, in long form.

    ``position`` and ``label`` tell the entry, ``item`` and ``value`` the
    measure. Panels: ``kpis`` (one entry without a label), ``trend`` (months),
    ``products``, ``issues`` and ``companies`` with the largest ones, and
    ``risks``, the emerging-risk report over ``e``, which ignores the filters.
    """
    largest = F.col("complaints").desc()
    risks = risk.emerging_risks(risk.risk_score(risk.period_counts(e)))
    pair = F.concat(F.coalesce("product", F.lit("")), F.lit(" \u2014 "), F.coalesce("issue", F.lit("")))
    panels = [
        _measures(reports.view_kpis(view), "kpis", ["complaints", "companies", "timely_pct", "products"]),
        _measures(reports.monthly_volume(view), "trend", ["complaints"], [F.col("year_month")], F.col("year_month")),
        _measures(reports.top_products(view), "products", ["complaints"], [largest, F.col("product").asc_nulls_first()], F.col("product")),
        _measures(reports.top_issues(view), "issues", ["complaints"], [largest, F.col("issue")], F.col("issue")),
        _measures(reports.view_company_scorecard(view), "companies", ["complaints", "timely_pct"], [largest, F.col("company")], F.col("company")),
        _measures(risks, "risks", [c for c in risk.RISK_COLUMNS if c not in ("product", "issue")], risk_order(), pair),
    ]
    return reduce(DataFrame.unionByName, panels)


def model_figures(e: DataFrame, root: str) -> DataFrame | None:
    """``test_rows``, ``roc_auc`` and ``f1`` from the saved metrics record of a model trained on ``e``.

    The dashboard shows them beside its panels; they are also written to
    ``root`` as a record of their own. Where all closed complaints ended alike
    there is no model and no record.
    """
    if features.label_relief(e).select(LABEL).distinct().count() < 2:
        return None
    train_model(e, f"{root}/model", f"{root}/outputs")
    figures = exports.read_summary_json(e.sparkSession, f"{root}/outputs/model_metrics", MODEL_FIGURES)
    exports.write_summary_json(figures, f"{root}/figures")
    return figures


def dashboard_view_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard panels for the dashboard's default filter choice; the model's figures are written beside them."""
    e = stored(eligible_complaints(spark, data_dir).drop("narrative"), "dashboard")
    model_figures(e, fresh_dir(spark, "dashboard-model"))
    columns = ["year_month", "product", "issue", "company", "is_timely"]
    view = reports.filter_view(e, DASHBOARD_PRODUCTS, DASHBOARD_STATES, DASHBOARD_DATES).select(*columns)
    return dashboard_panels(stored(view, "dashboard-view"), e)
