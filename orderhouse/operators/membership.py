"""Joins of wide rows with few keys that move only the rows that may match.

A shuffled join moves every row, whole texts included, even where few of them have
a partner.  Here the keys are first noted as single bits of a small array, which all
tasks get.  A row without its bit has no partner and stays where it is; the others
go through the usual join, so results are exact however full the array is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18  # of 64 bits: 2 MB


def _bit(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(WORDS * 64))


def may_be_in(keys: DataFrame, key: str, value: Column | None = None) -> Column:
    """A condition on ``value`` (else the column named ``key``), of the type of
    ``key``: true for every value that ``keys`` holds and for few others, never NULL."""
    words = keys.select(_bit(F.col(key)).alias("place")).selectExpr(
        "place div 64 as id", "shiftleft(1L, cast(place % 64 as int)) as word"
    )
    every = keys.sparkSession.range(WORDS).withColumn("word", F.lit(0).cast("bigint"))
    words = words.groupBy("id").agg(F.bit_or("word").alias("word")).unionByName(every)
    words = words.groupBy("id").agg(F.bit_or("word").alias("word"))
    packed = words.agg(F.array_sort(F.collect_list(F.struct("id", "word")))["word"].alias("words"))
    place = _bit(F.col(key) if value is None else value)
    word = F.get(packed.scalar(), F.shiftright(place, 6).cast("int"))
    return F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 1


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``, those without a key included."""
    possible = may_be_in(keys, key)
    left = rows.where(possible).join(keys.select(key), key, "left_anti")
    return rows.where(~possible).unionByName(left.select(*rows.columns))
