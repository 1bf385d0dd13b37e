"""The layered warehouse: raw tables, bronze views, silver and gold tables.

``refresh`` rebuilds every layer from the four sources with one clock.  Silver
is published once and read back by the four gold builds, so the
deduplication shuffle runs once per refresh, not once per gold table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.config import PipelineConfig
from orderhouse.operators.quality import rejected_orders
from orderhouse.operators.tallies import order_tallies
from orderhouse.plans import gold, silver, updates
from orderhouse.schemas import CLEAN_ORDER_COLUMNS
from orderhouse.sources import tables
from orderhouse.sources.store import Warehouse, checkpoint_root

RAW_TABLES = ("orders", "customers", "riders", "restaurants")
GOLD_TABLES = ("fct_delivery", "dim_customer", "dim_rider", "dim_restaurant")


def _counts(rows: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per (layer, table) with its row count, as one lazy union of
    global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in rows
    ]
    return reduce(DataFrame.unionByName, parts)


def load_raw(spark: SparkSession, data_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Read the four sources with declared schemas and publish them unchanged
    as raw tables."""
    return {
        name: wh.publish_table(tables.read_source(spark, data_dir, name), "raw", name)
        for name in RAW_TABLES
    }


def load_raw_sources(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or Warehouse(spark)
    raw = load_raw(spark, data_dir, wh)
    return _counts([("raw", n, df) for n, df in raw.items()]).select(
        F.col("table_name").alias("source"), "row_count"
    )


def load_csv_seeds(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Load the four sources from ``<folder>/<table>.csv``, files or folders
    with a header row, into raw tables; returns the raw orders."""
    wh = wh or Warehouse(spark)
    for name in RAW_TABLES:
        stem, _ = tables.SOURCES[name]
        wh.publish_table(tables.read_csv_source(spark, f"{folder}/{stem}.csv", name), "raw", name)
    return wh.table("raw", "orders")


def publish_bronze(wh: Warehouse) -> dict[str, DataFrame]:
    """Pass-through views over the raw tables."""
    return {
        name: wh.publish_view("bronze", name, f"SELECT * FROM `raw`.`{name}`")
        for name in RAW_TABLES
    }


def bronze_views(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or Warehouse(spark)
    load_raw(spark, data_dir, wh)
    return publish_bronze(wh)["orders"]


# Silver and the fact are stored one folder per order month.
MONTH_PARTITION = ["order_month"]
# The view of the silver version that the gold tables were last built from.
BUILT_FROM = "source_orders"


def build_silver(wh: Warehouse, cfg: PipelineConfig) -> DataFrame:
    """Publish silver clean orders.  The warehouse's silver also carries
    ``extracted_at``, the stamp of the correction extract a row came from
    (NULL for rows of the original order extract), so later corrections can
    be upserted month by month."""
    clean = silver.clean_orders(wh.table("bronze", "orders"), cfg)
    return wh.publish_table(
        updates.with_base_stamp(clean), "silver", "clean_orders", MONTH_PARTITION,
        orders_content(wh.table("bronze", "orders"), cfg),
    )


def orders_content(orders: DataFrame, cfg: PipelineConfig) -> str:
    """What silver is made of, apart from corrections: the order extract and the
    rules that it was cleaned by."""
    return f"{tables.fingerprint(orders)} {cfg.as_of} {'/'.join(cfg.cities)}"


def merge_extract(
    spark: SparkSession, data_dir: str, cfg: PipelineConfig = PipelineConfig(), wh: Warehouse | None = None
) -> DataFrame:
    """Upsert a folder's correction extract into silver and return all of silver.

    Corrections of earlier extracts stay: the published silver is built anew only if
    there is none or it stems from another order extract.
    """
    wh = wh or Warehouse(spark)
    orders, extract = tables.orders(spark, data_dir), tables.order_updates(spark, data_dir)
    content = orders_content(orders, cfg)
    if wh.content("silver", "clean_orders") == content:
        merged, months = updates.merge_updates_by_month(wh.snapshot("silver", "clean_orders"), extract, cfg)
        return wh.publish_partitions(merged, "silver", "clean_orders", "order_month", months, in_place=True)
    base = updates.with_base_stamp(silver.clean_orders(orders, cfg))
    merged = updates.merge_updates(base, extract, cfg)
    return wh.publish_table(merged, "silver", "clean_orders", MONTH_PARTITION, content)


def refresh_tallies(wh: Warehouse) -> DataFrame:
    """Bring ``gold.order_tallies`` up to date with silver and return it.

    Only orders of the months whose folders changed since the last count are read.
    Tallies are several rows an order, so they are written where they were counted: a
    month has more files, but no row is moved again.
    """
    version, counted = wh.version("silver", "clean_orders"), wh.content("gold", "order_tallies")
    clean = wh.snapshot("silver", "clean_orders")
    if not counted:
        return wh.publish_table(order_tallies(clean), "gold", "order_tallies", MONTH_PARTITION, version, in_place=True)
    months = changed_months(wh, counted, version)
    if not months:
        return wh.table("gold", "order_tallies")
    changed = order_tallies(clean.where(F.col("order_month").isin(months)))
    return wh.publish_partitions(changed, "gold", "order_tallies", "order_month", months, version, in_place=True)


def changed_months(wh: Warehouse, before: str, after: str) -> list[str]:
    """Months that two versions of a table don't hold in the same folder."""
    old, new = wh.partition_locations(before), wh.partition_locations(after)
    return sorted(m for m in old.keys() | new.keys() if old.get(m) != new.get(m))


def masters_content(wh: Warehouse) -> str:
    return " ".join(tables.fingerprint(wh.table("bronze", name)) for name in RAW_TABLES[1:])


def build_gold(wh: Warehouse, clean: DataFrame, cfg: PipelineConfig) -> dict[str, DataFrame]:
    built = {
        "fct_delivery": gold.fct_delivery(clean, cfg),
        "dim_customer": gold.dim_customer(wh.table("bronze", "customers"), clean, cfg),
        "dim_rider": gold.dim_rider(wh.table("bronze", "riders"), clean, cfg),
        "dim_restaurant": gold.dim_restaurant(wh.table("bronze", "restaurants"), clean, cfg),
    }
    # The fact's rows are those of silver, which is stored by month already.
    published = {
        name: wh.publish_table(df, "gold", name, MONTH_PARTITION if name == "fct_delivery" else None, in_place=True)
        for name, df in built.items()
    }
    note_source(wh, masters_content(wh))
    return published


def note_source(wh: Warehouse, masters: str) -> None:
    """Record, as a view, which version of silver and which master rows all of gold
    is built from."""
    version = wh.version("silver", "clean_orders")
    wh.publish_view("gold", BUILT_FROM, f"SELECT * FROM {version}", version, masters)


def refresh(
    spark: SparkSession, data_dir: str, cfg: PipelineConfig = PipelineConfig(),
    wh: Warehouse | None = None,
) -> DataFrame:
    """Rebuild raw, bronze, silver and gold; one row per published table with
    its row count.  Every table is replaced whole and atomically, so a second
    run, or a run restarted after a stop, ends with the same tables."""
    wh = wh or Warehouse(spark)
    raw = load_raw(spark, data_dir, wh)
    bronze = publish_bronze(wh)
    clean = build_silver(wh, cfg)
    gold_tables = build_gold(wh, clean, cfg)
    rows = [("raw", n, df) for n, df in raw.items()]
    rows += [("bronze", n, df) for n, df in bronze.items()]
    rows += [("silver", "clean_orders", clean)]
    rows += [("gold", n, df) for n, df in gold_tables.items()]
    return _counts(rows)


def reconciliation(
    spark: SparkSession, data_dir: str, cfg: PipelineConfig = PipelineConfig(),
    wh: Warehouse | None = None,
) -> DataFrame:
    """Refresh, then reconcile row counts between layers: one row per check."""
    wh = wh or Warehouse(spark)
    refresh(spark, data_dir, cfg, wh)
    clean = wh.table("silver", "clean_orders")
    raw_orders = wh.table("raw", "orders")
    rejected = rejected_orders(raw_orders, cfg.as_of)
    dr = wh.table("gold", "dim_rider")

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
            F.lit(name).alias("metric"), "value"
        )

    ids = clean.agg(
        F.count_distinct(F.coalesce(F.col("order_id"), F.lit("\u0000null"))).cast("bigint").alias("value")
    ).select(F.lit("ids").alias("metric"), "value")
    overflow = dr.agg(
        F.count_if(
            F.col("successful_deliveries") + F.col("failed_deliveries") + F.col("cancelled_deliveries")
            > F.col("total_deliveries")
        ).cast("bigint").alias("value")
    ).select(F.lit("overflow").alias("metric"), "value")
    metrics = reduce(DataFrame.unionByName, [
        n(wh.table("gold", "fct_delivery"), "fact"),
        n(clean, "silver"),
        ids,
        n(raw_orders, "raw"),
        n(rejected, "rejected"),
        n(wh.table("gold", "dim_customer"), "dc"),
        n(wh.table("raw", "customers"), "mc"),
        n(dr, "dr"),
        n(wh.table("raw", "riders"), "mr"),
        n(wh.table("gold", "dim_restaurant"), "dd"),
        n(wh.table("raw", "restaurants"), "md"),
        overflow,
    ])
    names = ["fact", "silver", "ids", "raw", "rejected", "dc", "mc", "dr", "mr", "dd", "md", "overflow"]
    # Twelve one-row counts turned into one row of columns.
    one = metrics.groupBy().pivot("metric", names).agg(F.first("value"))
    checks = [
        ("fact_vs_silver", "fact", "silver"),
        ("silver_unique_ids", "ids", "silver"),
        ("raw_vs_clean_and_rejected", "raw", "silver + rejected"),
        ("dim_customer_vs_master", "dc", "mc"),
        ("dim_rider_vs_master", "dr", "mr"),
        ("dim_restaurant_vs_master", "dd", "md"),
        ("rider_status_overflow", "overflow", "0"),
    ]
    stacked = one.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(name).alias("check"),
                    F.expr(left).cast("bigint").alias("left_value"),
                    F.expr(right).cast("bigint").alias("right_value"),
                )
                for name, left, right in checks
            ])
        ).alias("c")
    )
    return stacked.select(
        "c.check", "c.left_value", "c.right_value",
        (F.col("c.left_value") == F.col("c.right_value")).alias("passed"),
    )


def apply_extract(
    wh: Warehouse, extract: DataFrame, cfg: PipelineConfig = PipelineConfig()
) -> dict[str, DataFrame]:
    """Apply a correction extract to the published warehouse: upsert silver
    and bring gold up to date, rewriting only what the extract can change.

    Silver and the fact are rewritten only in the order months the extract
    touches; each dimension only in the rows of keys whose orders changed.
    Inputs are pinned snapshots, so the result equals a full rebuild over
    the merged silver, and running the same extract again changes nothing.

    Changes are measured against the silver that gold was last built from.
    If a run stopped after publishing silver, or silver was published
    otherwise, the next run brings gold up to date with all of it.
    """
    in_step = wh.version("gold", BUILT_FROM) == wh.version("silver", "clean_orders")
    ids = updates.touched_ids(extract, cfg) if in_step else None
    current = wh.snapshot("silver", "clean_orders")
    merged_months, months = updates.merge_updates_by_month(current, extract, cfg)
    wh.publish_partitions(merged_months, "silver", "clean_orders", "order_month", months, in_place=True)
    merged = wh.snapshot("silver", "clean_orders")
    before = wh.snapshot("gold", BUILT_FROM)
    months = changed_months(wh, wh.version("gold", BUILT_FROM), wh.version("silver", "clean_orders"))
    in_months = F.col("order_month").isin(months)
    checkpoint_root(wh.spark)
    added, removed = (
        rows.checkpoint()
        for rows in updates.changed_rows(before.where(in_months), merged.where(in_months), ids)
    )
    clean_merged = merged.select(*CLEAN_ORDER_COLUMNS)
    out = {
        "fct_delivery": wh.publish_partitions(
            updates.refresh_fact(clean_merged, months, cfg), "gold", "fct_delivery",
            "order_month", months, in_place=True,
        )
    }
    dims = {
        "dim_rider": updates.refresh_dimension(
            wh.snapshot("gold", "dim_rider"), wh.table("bronze", "riders"), clean_merged,
            added, removed, "rider_id", gold.dim_rider, cfg,
        ),
        "dim_restaurant": updates.refresh_dimension(
            wh.snapshot("gold", "dim_restaurant"), wh.table("bronze", "restaurants"), clean_merged,
            added, removed, "restaurant_id", gold.dim_restaurant, cfg,
        ),
        "dim_customer": updates.refresh_dimension(
            wh.snapshot("gold", "dim_customer"), wh.table("bronze", "customers"), clean_merged,
            added, removed, "customer_id", gold.dim_customer, cfg,
        ),
    }
    out.update({name: wh.publish_table(df, "gold", name) for name, df in dims.items()})
    note_source(wh, wh.content("gold", BUILT_FROM) or "")
    return out


def apply_folder(
    spark: SparkSession, data_dir: str, cfg: PipelineConfig = PipelineConfig(), wh: Warehouse | None = None
) -> dict[str, DataFrame]:
    """Apply a folder's correction extract to silver and gold.

    Works on the published tables, with the corrections that they hold.  Silver is
    built first only if it stems from another order extract, and gold only if the
    master lists have changed.
    """
    wh = wh or Warehouse(spark)
    if wh.content("silver", "clean_orders") != orders_content(tables.orders(spark, data_dir), cfg):
        refresh(spark, data_dir, cfg, wh)
    else:
        masters = " ".join(tables.fingerprint(tables.read_source(spark, data_dir, name)) for name in RAW_TABLES[1:])
        if wh.content("gold", BUILT_FROM) != masters:
            load_raw(spark, data_dir, wh)
            publish_bronze(wh)
            build_gold(wh, wh.table("silver", "clean_orders"), cfg)
    return apply_extract(wh, tables.order_updates(spark, data_dir), cfg)
