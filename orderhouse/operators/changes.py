"""What differs between two extracts of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def extract_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` of every key whose rows differ.

    A key's rows are a set: order and exact repeats don't matter, and NULL is a key
    like any other.  ``change`` is 'added', 'removed' or 'changed'; for changed keys,
    ``changed_columns`` names the columns whose sets of values differ.

    Keys are dealt into ranges by hash.  Ranges with equal checksums are left out
    before any row moves, so the work grows with what has changed.
    """
    columns, names = earlier.columns, [c for c in earlier.columns if c != key]
    both = earlier.select(*columns, F.lit(1).alias("_in")).unionByName(later.select(*columns, F.lit(2).alias("_in")))
    both = both.withColumn("_range", F.pmod(F.xxhash64(key, F.col(key).isNull()), F.lit(RANGES)))
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    checksum = [F.sum(F.when(F.col("_in") == side, row_hash)) for side in (1, 2)]
    differing = both.groupBy("_range").agg(checksum[0].alias("a"), checksum[1].alias("b")).where("not a <=> b")
    rows = both.join(F.broadcast(differing.select("_range")), "_range", "left_semi")
    rows = rows.groupBy(*columns).agg(F.bit_or("_in").alias("_in"))
    keys = rows.groupBy(F.col(key).alias("_key")).agg(
        F.bit_or("_in").alias("_sides"), F.min("_in").alias("_least")
    ).where("_least < 3")
    keys = keys.select("_key", "_sides")
    values = F.explode(
        F.array(*[F.struct(F.lit(at).alias("at"), F.col(c).cast("string").alias("value")) for at, c in enumerate(names)])
    )
    changed = keys.where("_sides = 3")
    cells = rows.join(changed, rows[key].eqNullSafe(changed["_key"]), "left_semi").select(key, "_in", values.alias("v"))
    cells = cells.groupBy(key, "v.at", "v.value").agg(F.bit_or("_in").alias("_in")).where("_in < 3")
    found = cells.groupBy(key).agg(F.array_sort(F.collect_set("at")).alias("_at"))
    listed = F.transform(F.coalesce("_at", F.array().cast("array<int>")), lambda at: F.array(*map(F.lit, names))[at])
    return keys.join(found, keys["_key"].eqNullSafe(found[key]), "left").select(
        F.col("_key").alias(key),
        F.when(F.col("_sides") == 1, "removed").when(F.col("_sides") == 2, "added").otherwise("changed").alias("change"),
        F.when(F.col("_sides") == 3, listed).alias("changed_columns"),
    )
