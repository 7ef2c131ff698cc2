"""Mixing sources to target weights: a Pfair schedule of document blocks.

Each source's documents are dealt into blocks. Block j of a source with weight
w (a share of all slots) is released at slot floor(j / w) and due by slot
ceil((j + 1) / w); earliest deadline first fills one slot after another. As
long as every source has blocks left, each prefix of the stream holds every
source's share with an error of less than one block.

Releases and deadlines follow from the weights themselves, so the error does
not grow with the stream. The schedule is one row, folded by SQL's
``aggregate``, with a step for each block and not for each document; it ends
where the first source runs out. From there on blocks are placed by their
deadlines alone. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.llm.frames import unused_name
from redress.session import stored

#: Slots that are scheduled in one fold; the schedule is the same for any number.
PERIOD = 1000
BLOCK_ROWS = 16
#: Parts that a source's documents are numbered in, side by side.
SHARDS = 1024
#: Weights are whole numbers with a sum of about 2 to this power, so that products with block numbers fit a LONG.
WEIGHT_BITS = 30
#: The weight of a source without one, as a part of all given weights.
LEAST_SHARE = 0.001


def whole_weights(weights: DataFrame) -> DataFrame:
    """``(source, share)``: the weights, all scaled by one power of two, as whole numbers of at least 1.

    ``weights`` has ``source`` and a ``weight``; null or non-positive weights
    count as ``LEAST_SHARE`` of the others' sum.
    """
    clean = weights.groupBy("source").agg(F.max(F.when(F.col("weight") > 0, F.col("weight").cast("double"))).alias("weight"))
    everything = Window.partitionBy(F.lit(0))
    given = F.sum("weight").over(everything)
    clean = clean.select("source", F.coalesce("weight", LEAST_SHARE * given, F.lit(1.0)).alias("weight"))
    scale = F.pow(F.lit(2.0), WEIGHT_BITS - F.ceil(F.log2(F.sum("weight").over(everything))))
    return clean.select("source", F.greatest(F.lit(1), F.round(F.col("weight") * scale)).cast("long").alias("share"))


def block_schedule(shares: DataFrame, period: int = PERIOD) -> tuple[DataFrame, DataFrame]:
    """The slots of blocks while every source has some left, and what places the later ones.

    ``shares`` has ``(source, share, blocks)``. The first result is ``(source,
    block, slot)``, the second ``(source, share, total, place, sources, slots)``,
    where ``slots`` is the length of the schedule. Earliest deadline first: of
    the released blocks the one with the smallest deadline takes the slot, ties
    to the source that sorts first.
    """
    rows = shares.agg(F.sort_array(F.collect_list(F.struct("source", "share", "blocks"))).alias("shares"))
    rows = rows.where(F.size("shares") > 0).withColumn("total", F.expr("aggregate(shares, 0L, (s, x) -> s + x.share)"))
    rows = rows.withColumn("slots", F.expr("array_min(transform(shares, x -> x.blocks * total div x.share))"))
    # state.given: blocks that each source has had; its next block is number given[i].
    next_blocks = """
        transform(shares, (x, i) -> named_struct(
            'due', ((state.given[i] + 1) * total + x.share - 1) div x.share,
            'place', i,
            'released', state.given[i] * total div x.share))"""
    chosen = f"array_min(filter({next_blocks}, block -> block.released <= slot)).place"
    fold = f"""
        aggregate(
            sequence(run * {period}, least((run + 1) * {period}, slots) - 1),
            named_struct('given', past.given, 'order', CAST(array() AS ARRAY<INT>)),
            (state, slot) -> transform(array({chosen}), chosen -> named_struct(
                'given', transform(state.given, (g, i) -> g + IF(i = chosen, 1L, 0L)),
                'order', concat(state.order, array(chosen))))[0])"""
    runs = f"""
        aggregate(
            sequence(0L, (slots - 1) div {period}),
            named_struct('given', transform(shares, x -> 0L), 'runs', CAST(array() AS ARRAY<STRUCT<first: ARRAY<BIGINT>, order: ARRAY<INT>>>)),
            (past, run) -> transform(array({fold}), done -> named_struct(
                'given', done.given,
                'runs', concat(past.runs, array(named_struct('first', past.given, 'order', done.order)))))[0],
            past -> past.runs)"""
    rows = stored(rows.withColumn("runs", F.expr(runs)), "block-schedule")
    places = rows.select("total", "slots", F.size("shares").alias("sources"), F.posexplode("shares").alias("place", "share"))
    places = places.select("share.source", "share.share", "total", "place", "sources", "slots")
    turns = rows.select("shares", F.posexplode("runs").alias("run", "part")).select("run", "part", F.posexplode("shares").alias("place", "share"))
    own = F.expr(f"filter(transform(part.order, (s, t) -> IF(s = place, run * {period}L + t, NULL)), t -> t IS NOT NULL)")
    turns = turns.select("share.source", F.expr("part.first[place]").alias("first"), F.posexplode(own).alias("n", "slot"))
    return turns.select("source", (F.col("first") + F.col("n")).alias("block"), "slot"), places


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    period: int = PERIOD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``docs`` with ``mix_slot``, the slot of its block, and ``mix_place``, its place in the block.

    Ordered by both, the rows are the mixed stream. Every row stays: once a
    source has run out, its later slots are empty and the others go on in
    proportion. Within a source the order is shuffled by a hash of the id. A
    null source is a source like any other; one without a weight gets a
    thousandth of the others' weights. Existing columns of these two names are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("mix_slot", "mix_place")])
    name, shard, number = (unused_name(docs, x) for x in ("source_key", "shard", "number"))
    # Never null, so that the join below finds the rows where the window left them.
    encoded = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    key = F.xxhash64(doc_id)
    dealt = docs.withColumn(name, encoded).withColumn(shard, F.pmod(key, F.lit(SHARDS)))

    sizes = stored(dealt.groupBy(F.col(name).alias("source"), F.col(shard).alias("part")).agg(F.count("*").alias("n")), "source-sizes")
    named = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"), "weight")
    wanted = sizes.select("source").distinct().join(named, "source", "left")
    blocks = sizes.groupBy("source").agg(F.ceil(F.sum("n") / block_rows).alias("blocks"))
    turns, places = block_schedule(whole_weights(wanted).join(blocks, "source"), period)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    parts = parts.withColumn("first", F.floor(F.col("before") / block_rows))
    # Each part gets the slots of its own blocks.
    held = parts.select("source", "part", F.explode(F.sequence("first", F.floor((F.col("before") + F.col("n") - 1) / block_rows))).alias("block"))
    held = held.join(turns, ["source", "block"]).groupBy("source", "part").agg(F.sort_array(F.collect_list("slot")).alias("turns"))
    parts = parts.join(places, "source").join(held, ["source", "part"], "left")
    plan = F.struct("before", "first", "turns", "share", "total", "place", "sources", "slots")
    parts = stored(parts.select(F.col("source").alias(name), F.col("part").alias(shard), plan.alias(number)), "source-parts")

    own = Window.partitionBy(name, shard).orderBy(F.shiftrightunsigned(key, 10), doc_id)
    row = unused_name(dealt, "row")
    joined = dealt.withColumn(row, F.row_number().over(own) - 1).join(parts, [name, shard])
    plan = F.col(number)
    place = F.col(row) + plan["before"]
    block = F.floor(place / block_rows)
    turn = F.get(plan["turns"], (block - plan["first"]).cast("int"))
    due = F.call_function("div", (block + 1) * plan["total"], plan["share"])
    later = plan["slots"] + (due - plan["slots"]) * plan["sources"] + plan["place"]
    return joined.select(
        *docs.columns,
        F.coalesce(turn, later).alias("mix_slot"),
        F.pmod(place, F.lit(block_rows)).cast("int").alias("mix_place"),
    )
