"""Merkle trees over the rows of a dataset, one per run of rows and one over all runs.

Every row is a leaf.  A run's leaves lie in order; every ``fanout`` consecutive
nodes have one parent, and so on up to the run's own root; the runs' roots, in
order, likewise lead to the root of the dataset.  Each leaf gets its proof: the
siblings on its way up, from which anyone who holds the row can work out the root.

Parents are made by slots: conditional aggregates over the leaves below a parent
spread its children into ``fanout`` columns.  Joined together they give the parent's
hash; without a leaf's own slot they are its siblings.  Leaves climb several levels
per shuffle, grouped under an ancestor with a bounded number of leaves, so a run
may hold any share of all rows.

NULLs are values of their own.  Rows with the same order value, also a NULL one, lie
in order of their hashes, and repeated rows are leaves of their own.  An empty table
gives an empty result.  Other columns than those named are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.ranking import positions_within
from orderhouse.sources.store import checkpoint_root

LEAVES_PER_GROUP = 1024
HEX = 64  # characters of a hash


def field(value: Column) -> Column:
    """A value as hashed: ``-`` for NULL, else its length in UTF-8 bytes, a colon
    and the value, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: Column | str) -> Column:
    return F.sha2(F.concat(*[field(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def _climb(nodes: DataFrame, size: int, fanout: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path`` and ``root`` to nodes with ``run, position, size, node``.

    ``size`` is the largest number of nodes in a run; ``above`` does the same for
    the runs' own roots.
    """
    levels = 1
    while fanout**levels < size and fanout ** (levels + 1) <= LEAVES_PER_GROUP:
        levels += 1
    width = fanout**levels
    ancestors = [f"above_{level}" for level in range(levels - 1, -1, -1)]
    nodes = nodes.select("*", F.expr(f"position div {width}").alias("group")).repartition("run", "group")
    rows = nodes.select(
        "*",
        F.array().cast("array<struct<slot:int,siblings:string>>").alias("path"),
        F.col("node").alias("top"),
        *[F.expr(f"position div {fanout ** int(a[6:])}").alias(a) for a in ancestors],
    )
    for level in range(1, levels + 1):
        # All leaves below one parent; the keys are nested, so one sort serves all levels.
        below = Window.partitionBy("run", "group", *[a for a in ancestors if int(a[6:]) >= level])
        own = F.col(f"above_{level - 1}") % fanout
        slots = [F.max(F.when(own == slot, F.col("top"))).over(below).alias(f"slot_{slot}") for slot in range(fanout)]
        rows = rows.select("*", own.cast("int").alias("own"), *slots)
        children = [F.col(f"slot_{slot}") for slot in range(fanout)]
        others = [F.when(F.col("own") != slot, child) for slot, child in enumerate(children)]
        step = F.struct(F.col("own").alias("slot"), F.concat_ws("", *others).alias("siblings"))
        climbs = F.col("size") > fanout ** (level - 1)  # else this run has one node left
        rows = rows.withColumns(
            {
                "path": F.when(climbs, F.concat("path", F.array(step))).otherwise(F.col("path")),
                "top": F.when(climbs, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("top")),
            }
        ).drop("own", *[f"slot_{slot}" for slot in range(fanout)])
    rows = rows.drop(*ancestors).checkpoint()
    tops = rows.groupBy("run", F.col("group").alias("position")).agg(
        F.expr(f"(any_value(size) + {width - 1}) div {width}").alias("size"), F.any_value("top").alias("node")
    )
    higher = above(tops) if size <= width else _climb(tops, -(-size // width), fanout, above)
    higher = higher.select("run", F.col("position").alias("group"), F.col("path").alias("onward"), "root")
    return rows.drop("top").join(higher, ["run", "group"]).select(
        *[c for c in nodes.columns if c != "group"], F.concat("path", "onward").alias("path"), "root"
    )


def with_proofs(leaves: DataFrame, run: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Add to every leaf ``subroot``, the root of its run; ``root``; and ``path``, an
    array of its ``slot`` and its ``siblings`` at each level, from the leaf up.

    ``run`` is a text column; runs lie in its order by bytes, NULL first.  The other
    columns of ``leaves`` are kept.
    """
    checkpoint_root(leaves.sparkSession)
    kept = F.struct(*leaves.columns).alias("kept")
    # '' for NULL, else '=' and the value: never NULL, and in the same order.
    name = F.coalesce(F.concat(F.lit("="), F.col(run)), F.lit(""))
    rows = leaves.select(kept, name.alias("run"), F.col(order).alias("place"), F.col(leaf).alias("node"))
    placed = positions_within(rows, "run", [F.col("place").asc_nulls_first(), F.col("node")])
    nodes = placed.select("kept", "run", F.col("_position").alias("position"), F.col("_size").alias("size"), "node")

    def across(subroots: DataFrame) -> DataFrame:
        one = subroots.select(F.lit(0).alias("all"), "run", "node")
        ordered = positions_within(one, "all", [F.col("run")]).select(
            F.col("run").alias("name"), F.lit("").alias("run"), F.col("_position").alias("position"),
            F.col("_size").alias("size"), "node",
        )
        empty = F.array().cast("array<struct<slot:int,siblings:string>>")
        top = _climb(
            ordered, ordered.count(), fanout,
            lambda roots: roots.select("run", "position", empty.alias("path"), F.col("node").alias("root")),
        )
        return top.select(
            F.col("name").alias("run"), F.lit(0).cast("long").alias("position"), "path",
            F.struct(F.col("node").alias("subroot"), "root").alias("root"),
        )

    largest = nodes.agg(F.max("size")).first()[0] or 0
    return _climb(nodes, largest, fanout, across).select("kept.*", "root.subroot", "root.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""

    def parent(node: Column, step: Column) -> Column:
        left = step["slot"] * HEX
        before = F.substring(step["siblings"], F.lit(1), left)
        after = F.substring(step["siblings"], left + 1, F.length(step["siblings"]))
        return F.sha2(F.concat(before, node, after), 256)

    return F.aggregate(path, leaf, parent)


def document_proofs(spark, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, a run per language, and an audit of it: about
    a seventh of the rows are checked with a changed length, which must fail."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_hash("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        leaf_hash("doc_id", "source", "lang", altered, "text").alias("seen"),
    )
    audited = with_proofs(leaves, "lang", "doc_id").withColumn("folded_root", folded(F.col("seen"), F.col("path")))
    return audited.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.concat_ws("", F.col("path")["siblings"]), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
