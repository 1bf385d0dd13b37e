"""Which items are most alike by the members that they share, exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.sources.store import checkpoint_root

# Members of more items than this are dealt out in blocks of items; the few largest
# of them are noted on the items instead.
LARGE_MEMBER = 1000
NOTED_MEMBERS = 8


def most_similar(
    visits: DataFrame, item: str, member: str, top: int = 10, large: int = LARGE_MEMBER
) -> DataFrame:
    """For each item, the ``top`` others with the highest share of common members:
    ``item, other, shared, similarity, position``.  Equal ones rank by more shared
    members, then by the smaller ``other``.

    Items meet where they share a member.  A member of very many items (a guest
    account, say) would bring nearly all pairs together.  The eight largest such
    members are therefore kept as bits of each item: they add to the pairs that
    meet anyway.  Of pairs that share nothing else, with the same bits in common,
    only those with the smallest others can rank, so these few are added.

    There are many more pairs than items or members.  They therefore carry numbers, in
    the order of the items, and what their score needs; names follow for the ranked ones.
    """
    checkpoint_root(visits.sparkSession)
    pairs = visits.select(F.col(item).alias("item"), F.col(member).alias("member"))
    pairs = pairs.where("item is not null and member is not null").distinct().checkpoint()
    degrees = pairs.groupBy("member").agg(F.count(F.lit(1)).alias("degree"))
    largest = degrees.where(F.col("degree") > large).orderBy(F.desc("degree"), "member").limit(NOTED_MEMBERS)
    noted = [row.member for row in largest.collect()]
    bit = F.lit(0)
    for place, name in enumerate(noted):
        bit = F.when(F.col("member") == F.lit(name), 1 << place).otherwise(bit)
    items = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("size"), F.bit_or(bit).cast("long").alias("bits"))
    items = items.sort("item").select(
        F.col("item").alias("name"), F.monotonically_increasing_id().alias("item"), "size", "bits"
    ).checkpoint()
    sized = F.shiftleft("size", NOTED_MEMBERS).bitwiseOR(F.col("bits"))

    blocks = F.ceil(F.col("degree") / large).cast("int")
    ordinary = pairs.where(~F.col("member").isin(noted)) if noted else pairs
    ordinary = ordinary.withColumnRenamed("item", "name").join(items, "name").select("member", "item", sized.alias("sized"))
    ordinary = ordinary.join(degrees.where("degree > 1"), "member").select(
        "member", "item", "sized", F.pmod(F.xxhash64("item"), blocks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"),
    )
    others = ordinary.toDF("member", "other", "other_sized", "met", "own")
    pair = ["item", "sized", "other", "other_sized"]
    found = ordinary.join(others, ["member", "own", "met"]).where("item < other").select(*pair, F.lit(1).alias("n"))
    if noted:
        by_bits = _smallest_by_common_bits(items, top + 1)
        alone = items.select("item", "bits", sized.alias("sized")).join(F.broadcast(by_bits), "bits")
        found = found.unionByName(alone.where("item < other").select(*pair, F.lit(0).alias("n")))
        turned = alone.where("item > other").select("other", "other_sized", "item", "sized", F.lit(0).alias("n"))
        found = found.unionByName(turned.toDF(*pair, "n"))
    shared = F.col("n") + F.bit_count(F.col("sized").bitwiseAND(F.col("other_sized")).bitwiseAND(F.lit((1 << NOTED_MEMBERS) - 1)))
    either = F.shiftright("sized", NOTED_MEMBERS) + F.shiftright("other_sized", NOTED_MEMBERS) - F.col("shared")
    scored = found.groupBy(*pair).agg(F.sum("n").alias("n")).withColumn("shared", shared)
    scored = scored.withColumn("similarity", F.col("shared") / either)
    ends = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    scored = scored.select(F.inline(ends), "shared", "similarity")
    best = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    ranked = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    names = items.select("item", "name")
    return ranked.join(names, "item").join(names.toDF("other", "other_name"), "other").select(
        F.col("name").alias("item"), F.col("other_name").alias("other"), "shared", "similarity", "position"
    )


def _smallest_by_common_bits(items: DataFrame, count: int) -> DataFrame:
    """For each set of bits that items have and each number of bits in common with
    it, the ``count`` smallest items, with size and bits: at most 255 x 8 x ``count`` rows."""
    by_size = Window.partitionBy("bits").orderBy("size", "item")
    smallest = items.where("bits > 0").withColumn("n", F.row_number().over(by_size)).where(F.col("n") <= count)
    smallest = smallest.select(F.col("item").alias("other"), "size", F.col("bits").alias("theirs"))
    bits = F.explode(F.array(*[F.lit(1 << place).cast("long") for place in range(NOTED_MEMBERS)])).alias("bit")
    ours = items.where("bits > 0").select("bits").distinct().select("bits", bits).where("bits & bit > 0")
    met = ours.join(smallest.select("*", bits).where("theirs & bit > 0"), "bit").drop("bit").distinct()
    common = F.bit_count(F.col("bits").bitwiseAND(F.col("theirs")))
    first = Window.partitionBy("bits", "common").orderBy("size", "other")
    ranked = met.withColumn("common", common).withColumn("n", F.row_number().over(first))
    return ranked.where(F.col("n") <= count).select(
        "bits", "other", F.shiftleft("size", NOTED_MEMBERS).bitwiseOR(F.col("theirs")).alias("other_sized")
    )
