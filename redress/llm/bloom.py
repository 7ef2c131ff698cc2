"""A blocked Bloom filter in Spark SQL: which rows may be on a list, told in the scan.

The filter saves work only: an exact join decides about the rows it passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.llm.frames import unused_name

#: A block has this many 64-bit words, and a value has one bit in each of them.
BLOCK_WORDS = 4
BITS_PER_VALUE = 16
#: The filter never exceeds 2**20 blocks (32 MB). A list of over 16 million values passes more, and the join still decides.
MAX_BLOCKS_LOG2 = 20


def _places(value: Column, blocks_log2: int) -> tuple[Column, list[Column]]:
    """The first word of the value's block, and its bit in each word of the block."""
    block = F.shiftrightunsigned(F.xxhash64(value), 64 - blocks_log2) if blocks_log2 else F.lit(0)
    bits = F.xxhash64(value, F.lit("bits"))
    return (block * BLOCK_WORDS).cast("int"), [
        F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(BLOCK_WORDS)
    ]


def _one(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def bloom_filter(listed: DataFrame, column: str, blocks_log2: int) -> Column:
    """The filter of all values in ``listed`` as one array of LONG words, computed once when a query needs it."""
    first, bits = _places(F.col(column), blocks_log2)
    set_bits = F.array(*[F.struct((first + k).alias("word"), _one(bit).alias("bits")) for k, bit in enumerate(bits)])
    words = listed.select(F.inline(set_bits)).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    every = listed.sparkSession.range(BLOCK_WORDS << blocks_log2).select(F.col("id").cast("int").alias("word"))
    words = every.join(words, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return words.agg(in_order.alias("words")).select(F.col("words.bits")).scalar()


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` and new columns that are computed once a row, however often filters and later columns use them."""
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def may_be_listed(df: DataFrame, column: str, listed: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag``: false for most values that are not listed, never for one that is.

    ``listed`` has distinct values in a column with the same name.
    """
    blocks = max(1, listed.count() * BITS_PER_VALUE // (64 * BLOCK_WORDS))
    blocks_log2 = min(MAX_BLOCKS_LOG2, (blocks - 1).bit_length())
    first, bits = _places(F.col(column), blocks_log2)
    block = unused_name(df, "filter_block")
    df = computed_once(df, **{block: F.slice(bloom_filter(listed, column, blocks_log2), first + 1, F.lit(BLOCK_WORDS))})
    found = F.lit(True)
    for k, bit in enumerate(bits):
        found = found & (F.get(block, F.lit(k)).bitwiseAND(_one(bit)) != 0)
    return computed_once(df, **{flag: F.coalesce(found, F.lit(False))}).drop(block)
