"""What the narratives say: form letters that many complaints share, and the product a narrative speaks of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.text import narrative_words
from redress.operators.comparison import in_prior_period, in_recent_period

#: Scores this close are equal but for the order in which they were summed.
TIE = 1e-9


def form_letters(e: DataFrame) -> DataFrame:
    """Wordings that two or more complaints share, and their part in each issue's recent volume.

    Case, spacing, digits, punctuation and redactions don't matter; the order
    of the words does. A letter is named after its smallest complaint number.
    Complaints are counted per letter and company before they are shuffled, so
    a letter sent by a third of them costs no more than others.
    """
    words = narrative_words(F.col("narrative"))
    wording = F.when(F.size(words) > 0, F.sha2(F.array_join(words, " "), 256)).alias("wording")
    told = e.select("complaint_id", "product", "issue", "company", "date_received", wording).checkpoint()
    newest, day = told.select(F.max("date_received")).scalar(), F.col("date_received")
    counts = told.groupBy("product", "issue", "company", "wording").agg(
        F.min("complaint_id").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(in_recent_period(day, newest)).alias("recent"),
        F.count_if(in_prior_period(day, newest)).alias("prior"),
    ).checkpoint()
    letters = counts.where("wording IS NOT NULL").groupBy("wording").agg(
        F.min("first").alias("letter"), F.sum("n").alias("letter_complaints"), F.countDistinct("company").alias("companies")
    )
    volume = counts.groupBy(F.col("product").alias("of_product"), F.col("issue").alias("of_issue")).agg(F.sum("recent").alias("volume"))
    uses = counts.groupBy("product", "issue", "wording").agg(F.sum("recent").alias("recent_90d"), F.sum("prior").alias("prior_90d"))
    found = uses.where("recent_90d + prior_90d > 0").join(letters.where("letter_complaints > 1"), "wording")
    found = found.join(volume, (F.col("product") == F.col("of_product")) & F.col("issue").eqNullSafe(F.col("of_issue")))
    share = F.when(F.col("volume") > 0, F.col("recent_90d") / F.col("volume"))
    return found.select("product", "issue", "letter", "letter_complaints", "companies", "recent_90d", "prior_90d", share.alias("recent_share"))


def _distinct_words(rows: DataFrame, *keep: str | Column) -> DataFrame:
    return rows.select(*keep, F.array_distinct(narrative_words(F.col("narrative"))).alias("words")).where(F.size("words") > 0)


def suggest_products(e: DataFrame, new: DataFrame) -> DataFrame:
    """The product that each new complaint's narrative speaks of, by naive Bayes over the words of ``e``.

    ``margin`` is how far the suggestion is ahead of the runner-up, and
    ``evidence`` the word that tells the two apart best. The filed product is
    shown but not used. Complaints without a word are left out. The products
    are a short list of categories, so their totals travel as one array; the
    word counts stay in a table. Margin and evidence are NULL with one product.
    """
    told = _distinct_words(e, "product")
    # The empty word stands for the narrative itself.
    told = told.select("product", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counts = told.groupBy("product", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    words = counts.where("word <> ''")
    narratives, total = (F.sum(F.when(part, F.col("n")).otherwise(F.lit(0))) for part in (F.col("word") == "", F.col("word") != ""))
    products = counts.groupBy("product").agg(narratives.alias("narratives"), total.alias("total")).checkpoint()
    every = products.select(F.sum("narratives")).scalar()
    known = words.select(F.countDistinct("word")).scalar()
    table = products.select(
        "product", F.ln(F.col("narratives") / every).alias("prior"), (F.col("total") + known).alias("total")
    ).agg(F.array_sort(F.collect_list(F.struct("product", "prior", "total"))).alias("products")).checkpoint()

    categories = table.select("products").scalar()
    by_word = words.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("product", "n"))).alias("counts")).withColumn("products", categories)
    # One more than the narratives with the word, for each product in order.
    by_word = by_word.select("word", F.transform("products", lambda p: F.coalesce(F.col("counts")[p["product"]], F.lit(0)) + F.lit(1)).alias("n"))
    asked = _distinct_words(new, "complaint_id", F.col("product").alias("filed_product")).checkpoint()
    heard = asked.select("complaint_id", F.explode("words").alias("word")).join(by_word, "word")
    heard = heard.groupBy("complaint_id").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("heard"))

    def score(p: Column, place: Column) -> Column:
        likely = F.aggregate("heard", p["prior"], lambda total, w: total + F.ln(F.get(w["n"], place) / p["total"]))
        return F.struct(p["product"].alias("product"), place.alias("place"), likely.alias("score"))

    def best(scores: Column) -> Column:
        """The first product, in order of names, whose score no other one exceeds by more than a tie."""
        top = F.array_max(F.transform(scores, lambda s: s["score"]))
        return F.get(F.filter(scores, lambda s: s["score"] >= top - F.lit(TIE)), F.lit(0))

    found = asked.select("complaint_id", "filed_product").join(heard, "complaint_id", "left")
    found = found.withColumn("heard", F.coalesce("heard", F.array().cast(heard.schema["heard"].dataType)))
    found = found.withColumn("products", categories).withColumn("scores", F.transform("products", score))
    found = found.withColumn("first", best(F.col("scores")))
    found = found.withColumn("second", best(F.filter("scores", lambda s: s["product"] != F.col("first.product"))))
    ahead = F.col("first.score") - F.col("second.score")
    ours, theirs = F.col("first.place"), F.col("second.place")
    telling = F.transform("heard", lambda w: F.struct((-F.get(w["n"], ours) / F.get(w["n"], theirs)).alias("ratio"), w["word"].alias("word")))
    return found.select(
        "complaint_id",
        "filed_product",
        F.col("first.product").alias("suggested_product"),
        F.when(F.abs(ahead) > TIE, ahead).when(ahead.isNotNull(), F.lit(0.0)).alias("margin"),
        F.when(ahead.isNotNull(), F.array_min(telling)["word"]).alias("evidence"),
    )
