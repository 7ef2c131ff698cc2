"""Everything that was delivered: the versions of each complaint, and checks of every delivery against earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.text import strip_whitespace
from redress.operators import clean
from redress.operators.ordered import range_partitions
from redress.operators.updates import DELIVERY_ORDER
from redress.schema import CANONICAL, DATE_COLUMNS

#: Extract lines have no batch, so they come first.
LINE = [*DELIVERY_ORDER, "row_id"]
#: Columns whose values are categories; new ones are worth a look.
CATEGORIES = [c for c in CANONICAL if c not in (*DATE_COLUMNS, "narrative", "zip_code", "complaint_id")]


def delivered_lines(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Lines of the extract and, once each, of the update batches, with the 18 canonical columns as text."""
    batches = clean.to_canonical(updates.dropDuplicates(DELIVERY_ORDER), DELIVERY_ORDER)
    return clean.to_canonical(extract, ["row_id", "source_file"]).unionByName(batches, allowMissingColumns=True)


def complaint_versions(lines: DataFrame) -> DataFrame:
    """Each complaint's valid lines that differ from the valid line before, numbered from 1.

    Lines are compared by hashes of their cleaned columns. They are spread in
    order over the partitions, so a complaint with very many lines takes
    several; what each partition has of a complaint is then linked to the
    partition before.
    """
    valid = clean.trim_text(clean.require_fields(clean.parse_fields(lines)))
    hashes = F.array(*[F.xxhash64(c) for c in CANONICAL]).alias("hashes")
    ranged = range_partitions(valid.select("complaint_id", *LINE, hashes), ["complaint_id", *LINE])
    part = ["_part", "complaint_id"]
    within, across = Window.partitionBy(*part).orderBy(*LINE), Window.partitionBy("complaint_id").orderBy("_part")

    ends = ranged.groupBy(*part).agg(F.max(F.struct(*LINE, "hashes"))["hashes"].alias("end"))
    ends = ends.select(*part, F.lag("end").over(across).alias("carried")).where(F.col("carried").isNotNull())
    lined = ranged.withColumn("before", F.lag("hashes").over(within)).join(ends, part, "left")
    before = F.coalesce("before", "carried")
    differ = [F.when(F.get("hashes", F.lit(i)) != F.get(before, F.lit(i)), F.lit(c)) for i, c in enumerate(CANONICAL)]
    changed = F.when(before.isNotNull(), F.concat_ws(",", *differ)).alias("changed_columns")
    starts = lined.select(*part, *LINE, changed).where("changed_columns IS NULL OR changed_columns <> ''").checkpoint()

    sizes = starts.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")
    sizes = sizes.select(*part, earlier, F.sum("n").over(Window.partitionBy("complaint_id")).alias("versions"))
    version = (F.col("earlier") + F.row_number().over(within)).cast("int")
    numbered = starts.join(sizes, part).withColumn("version", version)
    numbered = numbered.select(
        *[F.col(c).alias(f"of_{c}") for c in LINE], "version", (F.col("version") == F.col("versions")).alias("is_current"), "changed_columns"
    )
    same_line = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in LINE]
    values = [c for c in CANONICAL if c != "complaint_id"]
    return valid.join(numbered, same_line[0] & same_line[1] & same_line[2]).select(
        "complaint_id", "version", "row_id", *DELIVERY_ORDER, "is_current", "changed_columns", *values
    )


def check_deliveries(lines: DataFrame) -> DataFrame:
    """Missing, unreadable and new values per delivery and column, against all deliveries before it.

    A delivery is an extract file or an update batch. ``worst_yet`` marks a
    larger share of missing or unreadable values than any earlier delivery had;
    shares are compared exactly for deliveries of up to a billion lines. New
    values are counted for columns that hold categories.
    """
    delivery = ["source_file", "batch_id"]
    parsed = [*DATE_COLUMNS, "complaint_id"]
    readable = clean.parse_fields(lines.withColumns({f"raw_{c}": F.col(c) for c in parsed}))

    def counts(column: str) -> Column:
        raw = F.col(f"raw_{column}" if column in parsed else column)
        unreadable = F.count_if(raw.isNotNull() & F.col(column).isNull())
        return F.struct(F.lit(column).alias("column_name"), F.count_if(raw.isNull()).alias("missing"), unreadable.alias("unreadable"))

    totals = readable.groupBy(*delivery).agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("lines"), F.array(*[counts(c) for c in CANONICAL]).alias("columns")
    )
    # One row per delivery, so a window over all of them is short.
    place = F.row_number().over(Window.orderBy("batch_id", "first_row")).alias("place")
    totals = totals.select(*delivery, "lines", "columns", place).checkpoint()

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), strip_whitespace(F.col(c)).alias("value")) for c in CATEGORIES])
    values = lines.select(*delivery, F.inline(pairs)).where("value <> ''").distinct()
    places = totals.select(*[F.col(c).alias(f"of_{c}") for c in delivery], "place")
    same = F.col("source_file").eqNullSafe(F.col("of_source_file")) & F.col("batch_id").eqNullSafe(F.col("of_batch_id"))
    firsts = values.join(places, same).groupBy("column_name", "value").agg(F.min("place").alias("place"))
    new = firsts.groupBy("place", "column_name").agg(F.count(F.lit(1)).alias("new_values"))

    found = totals.select(*delivery, "lines", "place", F.inline("columns")).join(new, ["place", "column_name"], "left")
    scaled = (F.col("missing") + F.col("unreadable")).cast("decimal(38,0)") * F.lit(10**18)
    share = ((scaled - scaled % F.col("lines")) / F.col("lines")).cast("decimal(38,0)")
    earlier = Window.partitionBy("column_name").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("share", share).withColumn("worst", F.max("share").over(earlier))
    return found.select(
        *delivery,
        "column_name",
        "lines",
        "missing",
        "unreadable",
        F.when(F.col("column_name").isin(CATEGORIES), F.coalesce("new_values", F.lit(0))).alias("new_values"),
        F.coalesce(F.col("share") > F.col("worst"), F.lit(False)).alias("worst_yet"),
    )
