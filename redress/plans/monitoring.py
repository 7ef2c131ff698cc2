"""Monitoring jobs: the risk score over time, the relief model in use, late and dropped lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import clean, deliveries, features, metrics, monitoring, risk, updates
from redress.operators.model import fit_relief_model
from redress.plans.cleaning import clean_complaints, conformed_lines, eligible_complaints
from redress.plans.modeling import score_open
from redress.plans.reporting import emerging_risks, risk_order
from redress.plans.updates import clean_update_batches, merge_updates_into_table
from redress.session import fresh_dir, stored
from redress.sources import exports
from redress.sources.store import write_version
from redress.sources.tables import complaint_rows, complaint_updates


def backtest_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk score at every past month end beside the complaints that followed."""
    return risk.scores_at_month_ends(eligible_complaints(spark, data_dir))


def refresh_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update batches, export the new risk report and show what changed in it."""
    before = emerging_risks(spark, data_dir)
    merged = merge_updates_into_table(spark, data_dir)
    after = stored(risk.emerging_risks(risk.risk_score(risk.period_counts(merged))), "risk-report")
    exports.write_report_csv(after, fresh_dir(spark, "refreshed-risks"), risk_order())
    return risk.compare_reports(before, after)


def issue_narrative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set the recent narratives of each emerging risk apart from all others."""
    e = eligible_complaints(spark, data_dir)
    counts = risk.period_counts(e)
    risks = stored(risk.emerging_risks(risk.risk_score(counts)), "risk-report")
    recent_start = risk.window_bounds(e).select("recent_start").scalar()
    return monitoring.distinctive_terms(e, risks, recent_start)


def relief_forecast_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for open complaints beside the outcomes that later deliveries brought.

    The model learns from the extract alone. The metrics of the reviewed
    forecasts are written as one JSON record.
    """
    e = eligible_complaints(spark, data_dir)
    rows = features.holdout_by_id(features.label_relief(e))
    model = fit_relief_model(rows.where("split = 'train'").drop("split"))
    outcomes = updates.last_outcomes(complaint_updates(spark, data_dir))
    reviewed = stored(score_open(e, model).join(outcomes, "complaint_id"), "forecast-review")
    record = metrics.binary_metrics(metrics.confusion(reviewed)).withColumn("roc_auc", metrics.roc_auc(reviewed, "probability").scalar())
    exports.write_summary_json(record, fresh_dir(spark, "forecast-metrics"))
    return reviewed.select("complaint_id", "outcome_batch", "probability", "prediction", "received_relief")


def relief_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of newly delivered complaints are from those that the relief model learns from."""
    training = features.label_relief(eligible_complaints(spark, data_dir))
    known = clean_complaints(spark, data_dir).select("complaint_id")
    new = features.intake_features(updates.new_complaints(clean_update_batches(spark, data_dir), known))
    shares = features.value_shares(training, new)
    return features.feature_drift(spark.read.parquet(write_version(shares, fresh_dir(spark, "value-shares"))))


def company_response_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose timely share or relief rate got worse since the month before."""
    return monitoring.company_drift(eligible_complaints(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each extract file revises earlier months."""
    return monitoring.late_arrivals(clean_complaints(spark, data_dir))


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cleaning drops and why; the raw lines are written as a quarantine table."""
    parsed = clean.parse_fields(conformed_lines(spark, data_dir))
    dropped = stored(monitoring.dropped_lines(parsed), "dropped-lines")
    raw = complaint_rows(spark, data_dir).join(dropped.select("row_id"), "row_id", "left_semi")
    quarantine = spark.read.parquet(write_version(raw, fresh_dir(spark, "quarantine")))
    changes = monitoring.changed_columns(parsed, dropped.where(F.col("reason") == "repeat"))
    found = dropped.join(quarantine.select("row_id", "source_file"), "row_id").join(changes, "row_id", "left")
    return found.select("row_id", "source_file", "complaint_id", "reason", "kept_row_id", "changed_columns")


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken columns and renamed categories: each column of every extract file and update batch beside all earlier ones."""
    lines = deliveries.delivered_lines(complaint_rows(spark, data_dir), complaint_updates(spark, data_dir))
    return deliveries.check_deliveries(lines)


def complaint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each complaint, so that a later outcome replaces an earlier state but both stay on record."""
    lines = deliveries.delivered_lines(complaint_rows(spark, data_dir), complaint_updates(spark, data_dir))
    return spark.read.parquet(write_version(deliveries.complaint_versions(lines), fresh_dir(spark, "complaint-versions")))
