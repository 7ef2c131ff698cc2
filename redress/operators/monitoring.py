"""Watching the data and the companies: late lines, worsening handling, dropped lines, telling words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.numbers import percent
from redress.functions.text import narrative_words
from redress.operators.clean import trim_text
from redress.schema import CANONICAL, CLOSED_RESPONSES, REQUIRED

MIN_COMPANY_COMPLAINTS = 100
TERMS_PER_ISSUE = 15


def _month_number(month: Column) -> Column:
    """Calendar months since year 0 of a ``yyyy-MM`` text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Complaints that came in a later month's file than the month they were received in.

    Per file and month of receipt: how many there are, how many complaints of
    that month all earlier files had brought, and the first as a percentage of
    the second. A file's month stands before ``.csv`` at the end of its name.
    """
    file_month = F.regexp_extract("source_file", r"([0-9]{4}-(0[1-9]|1[0-2]))\.csv\z", 1)
    counts = clean.groupBy("source_file", "year_month").agg(F.count(F.lit(1)).alias("late_complaints"))
    counts = counts.where(file_month != "").withColumn("file", _month_number(file_month))
    # One row per file and month, so the windows are short.
    earlier = Window.partitionBy("year_month").orderBy("file").rangeBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum("late_complaints").over(earlier), F.lit(0)).alias("known_before")
    late = (F.col("file") - _month_number(F.col("year_month"))).alias("months_late")
    return counts.select("source_file", "year_month", late, "late_complaints", known).where("months_late > 0").withColumn(
        "revision_pct", percent(F.col("late_complaints"), F.col("known_before"))
    )


def company_drift(e: DataFrame, min_complaints: int = MIN_COMPANY_COMPLAINTS) -> DataFrame:
    """Each company's monthly timely share and relief rate, and their change since the calendar month before.

    A change is NULL when either month has no such share. A company is
    ``worsening`` in a month when a change is negative and none is positive,
    if it has at least ``min_complaints`` complaints in all.
    """
    response = F.col("company_response")
    relief = [r for r, v in CLOSED_RESPONSES.items() if v == 1]
    monthly = e.groupBy("company", "year_month").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.sum("is_timely").alias("timely"),
        F.count_if(response.isin(list(CLOSED_RESPONSES))).alias("closed"),
        F.count_if(response.isin(relief)).alias("relieved"),
    )
    # One row per month, so the windows are short however many complaints a company has.
    company = Window.partitionBy("company")
    by_month = company.orderBy("month")
    monthly = monthly.withColumn("month", _month_number(F.col("year_month")))
    adjacent = F.lag("month").over(by_month) == F.col("month") - 1
    before = {f"{c}_before": F.when(adjacent, F.lag(c).over(by_month)) for c in ("complaints", "timely", "closed", "relieved")}
    monthly = monthly.withColumns(before | {"in_all": F.sum("complaints").over(company)})

    def change(part: str, whole: str) -> tuple[Column, Column]:
        """Numerator and denominator of the exact difference between two shares."""
        a, b, c, d = (F.col(x).cast("decimal(18,0)") for x in (part, whole, f"{part}_before", f"{whole}_before"))
        return (a * d - c * b).cast("decimal(38,0)"), (b * d).cast("decimal(38,0)")

    timely, relieved = change("timely", "complaints"), change("relieved", "closed")
    # Without a share there is no change, neither a better nor a worse one.
    signs = [F.coalesce(F.when(whole > 0, F.sign(part)), F.lit(0.0)) for part, whole in (timely, relieved)]
    worse = (F.least(*signs) < 0) & (F.greatest(*signs) <= 0) & (F.col("in_all") >= min_complaints)
    return monthly.select(
        "company",
        "year_month",
        "complaints",
        percent(F.col("timely"), F.col("complaints")).alias("timely_pct"),
        percent(F.col("relieved"), F.col("closed")).alias("relief_pct"),
        percent(*timely).alias("timely_change"),
        percent(*relieved).alias("relief_change"),
        worse.alias("worsening"),
    )


def dropped_lines(parsed: DataFrame) -> DataFrame:
    """``(row_id, complaint_id, reason, kept_row_id)`` of every line that cleaning drops.

    The reason lists the missing required fields, or is ``repeat`` for a valid
    line of a complaint that has an earlier one, the line kept.
    """
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    lines = parsed.select("row_id", "complaint_id", missing.alias("reason"))
    kept = lines.where("reason = ''").groupBy("complaint_id").agg(F.min("row_id").alias("kept_row_id"))
    found = lines.join(kept, "complaint_id", "left").where("reason <> '' OR row_id <> kept_row_id")
    return found.withColumn("reason", F.when(F.col("reason") == "", "repeat").otherwise(F.col("reason")))


def changed_columns(parsed: DataFrame, repeats: DataFrame) -> DataFrame:
    """``(row_id, changed_columns)``: the cleaned columns in which each repeat differs from the line kept.

    Only repeats and the lines they repeat are looked up with their texts.
    """
    values = trim_text(parsed).select("row_id", F.struct(*CANONICAL).alias("line"))
    own = values.join(repeats.select("row_id", "kept_row_id"), "row_id")
    kept = values.join(repeats.select(F.col("kept_row_id").alias("row_id")).distinct(), "row_id", "left_semi")
    kept = kept.select(F.col("row_id").alias("kept_row_id"), F.col("line").alias("kept"))
    differ = [F.when(~F.col(f"line.{c}").eqNullSafe(F.col(f"kept.{c}")), F.lit(c)) for c in CANONICAL]
    return own.join(kept, "kept_row_id").select("row_id", F.concat_ws(",", *differ).alias("changed_columns"))


def distinctive_terms(e: DataFrame, pairs: DataFrame, recent_start: Column, k: int = TERMS_PER_ISSUE) -> DataFrame:
    """The ``k`` words of each pair's recent narratives whose share exceeds their share in all narratives most.

    ``pairs`` is a short list of (product, issue); a missing issue matches a
    missing one. A word is a run of letters and marks in any case, and counts
    once per narrative; redactions (``XXXX``) don't count. Words are counted
    per pair before they are shuffled, so common ones cost no more.
    """
    pairs = pairs.select(F.col("product").alias("of_product"), F.col("issue").alias("of_issue"))
    told = e.where(F.col("narrative").isNotNull()).select("product", "issue", "narrative", (F.col("date_received") >= recent_start).alias("recent"))
    match = F.col("recent") & (F.col("product") == F.col("of_product")) & F.col("issue").eqNullSafe(F.col("of_issue"))
    told = told.join(pairs, match, "left")
    pair = F.when(F.col("of_product").isNotNull(), F.struct("of_product", "of_issue"))
    # The empty word stands for the narrative itself.
    words = F.concat(F.array(F.lit("")), F.array_distinct(narrative_words(F.col("narrative"))))
    counts = told.select(pair.alias("pair"), F.explode(words).alias("word")).groupBy("pair", "word").agg(F.count(F.lit(1)).alias("n"))
    by_word = counts.groupBy("word").agg(
        F.sum("n").alias("overall"), F.collect_list(F.when(F.col("pair").isNotNull(), F.struct("pair", "n"))).alias("of_pairs")
    ).checkpoint()
    totals = by_word.where("word = ''")
    every = totals.select("overall").scalar()
    sizes = totals.select(F.inline("of_pairs")).select("pair", F.col("n").alias("size"))
    found = by_word.where("word <> ''").select("word", "overall", F.inline("of_pairs")).join(F.broadcast(sizes), "pair")
    ahead = F.col("n").cast("decimal(19,0)") * every - F.col("overall").cast("decimal(19,0)") * F.col("size")
    best = Window.partitionBy("pair").orderBy(F.col("ahead").desc(), "word")
    found = found.withColumn("ahead", ahead).where("ahead > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select(
        F.col("pair.of_product").alias("product"),
        F.col("pair.of_issue").alias("issue"),
        "rank",
        "word",
        F.col("n").alias("narratives"),
        (F.col("n") / F.col("size")).alias("issue_share"),
        (F.col("overall") / every).alias("overall_share"),
    )
