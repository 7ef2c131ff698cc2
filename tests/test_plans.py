"""Physical-plan properties the design relies on at scale."""

from __future__ import annotations

from redress.plans import cleaning, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def df_explain(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_reports_read_only_the_columns_they_use(spark, sf001):
    formatted = df_explain(reporting.monthly_product_trends(spark, sf001))
    assert "ReadSchema" in formatted and "consumer_complaint_narrative" not in formatted


def test_no_cross_or_nested_loop_joins(spark, sf001):
    for df in (reporting.emerging_risks(spark, sf001), reporting.view_kpis(spark, sf001),
               reporting.top_issues_per_product(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_deduplication_is_an_aggregate_not_a_window(spark, sf001):
    plan = _plan(cleaning.clean_complaints(spark, sf001))
    assert "Window" not in plan
    assert "LeftSemi" in plan and "HashAggregate" in plan
