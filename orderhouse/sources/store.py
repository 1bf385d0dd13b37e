"""Publishing warehouse tables and views in the Spark catalog.

A table is written whole to a fresh version folder under the warehouse root
and only then pointed to by the catalog (``CREATE TABLE ... LOCATION`` the
first time, ``ALTER TABLE ... SET LOCATION`` afterwards).  A partitioned table
is registered with all its partitions under a name of its own version, and the
public name is a view that one catalog change turns to it.  A reader therefore
sees the previous version or the new one, never a half-written folder or a mix
of partitions, and a job stopped mid-write leaves only an unreferenced folder
behind; running it again publishes a complete version.  Layers (raw, bronze,
silver, gold) are catalog databases.  Old versions stay until the storage's
own retention removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "orderhouse.warehouse.dir"
VERSION = "orderhouse.version"
CONTENT = "orderhouse.content"


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder that holds published tables.

    ``orderhouse.warehouse.dir`` when set, else Spark's own
    ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: the session's ``spark.checkpoint.dir``.

    Only when the session names none is a folder under the warehouse root
    chosen and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _quote(name: str) -> str:
    return f"`{name}`"


def _columns(df: DataFrame) -> str:
    return ", ".join(_quote(c) for c in df.columns)


class Warehouse:
    """Catalog-backed layers of published tables and views."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def qualified(self, layer: str, name: str) -> str:
        return f"{_quote(layer)}.{_quote(name)}"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)}")

    def new_version_path(self, layer: str, name: str) -> str:
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        return f"{self.table_root(layer, name)}/version={version}"

    def table_root(self, layer: str, name: str) -> str:
        """The folder holding every version of a table."""
        return f"{self.root}/{layer}/{name}"

    def publish_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        content: str = "",
        in_place: bool = False,
    ) -> DataFrame:
        """Replace ``layer.name`` whole with ``df`` and return the published
        table, columns in ``df``'s order.

        With ``partition_by`` rows are dealt by those columns first, so each
        partition gets few files (a large one is split further), and readers
        that filter on those columns skip the other folders.  With ``in_place`` they
        are written where they are, without a shuffle, a file for each partition
        that a task holds: for rows read from a table with the same partitions, or too
        many to move.  ``content`` notes what a partitioned table was made of, for
        ``content()``.
        """
        path = self.new_version_path(layer, name)
        if not partition_by:
            df.write.mode("errorifexists").parquet(path)
            self.point_to(layer, name, path, df.schema)
            return self.table(layer, name).select(*df.columns)
        self._write_partitions(df, path, partition_by, in_place)
        version = self._register_version(layer, name, path, df.schema, partition_by)
        self.spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
        return self.publish_view(layer, name, f"SELECT {_columns(df)} FROM {version}", version, content)

    def _write_partitions(self, df: DataFrame, path: str, partition_by: list[str], in_place: bool = False) -> None:
        dealt = df if in_place else df.hint("rebalance", *[F.col(c) for c in partition_by])
        dealt.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)

    def _register_version(
        self, layer: str, name: str, path: str, schema: StructType, partition_by: list[str]
    ) -> str:
        """Create the catalog entry of one version of a partitioned table, as
        yet without partitions; returns its qualified name."""
        self.ensure_layer(layer)
        version = self.qualified(layer, f"{name}__{uuid.uuid4().hex}")
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema)
        by = ", ".join(_quote(c) for c in partition_by)
        self.spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{path}'")
        return version

    def point_to(self, layer: str, name: str, path: str, schema: StructType) -> None:
        """Make the catalog entry of ``layer.name`` refer to a written folder.

        The entry is moved in place when the columns are unchanged and
        created afresh when they differ, since a moved entry keeps its old
        column list.
        """
        self.ensure_layer(layer)
        q = self.qualified(layer, name)
        exists = self.exists(layer, name)
        if exists and self._is_view(layer, name):
            self.spark.sql(f"DROP VIEW {q}")
            exists = False
        if exists:
            current = self.spark.table(f"{layer}.{name}").schema
            if sorted((f.name, f.dataType.simpleString()) for f in current) != sorted(
                (f.name, f.dataType.simpleString()) for f in schema
            ):
                self.spark.sql(f"DROP TABLE {q}")
                exists = False
        if exists:
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self.spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")

    def _is_view(self, layer: str, name: str) -> bool:
        for t in self.spark.catalog.listTables(layer):
            if t.name == name:
                return t.tableType == "VIEW"
        return False

    def publish_view(
        self, layer: str, name: str, query: str, version: str = "", content: str = ""
    ) -> DataFrame:
        """Publish a persistent view ``layer.name`` defined by ``query``; with
        ``version``, the view of that version of a partitioned table."""
        self.ensure_layer(layer)
        q = self.qualified(layer, name)
        if self.exists(layer, name) and not self._is_view(layer, name):
            self.spark.sql(f"DROP TABLE {q}")
        notes = ", ".join(f"'{key}' = '{value}'" for key, value in ((VERSION, version), (CONTENT, content)) if value)
        noted = f"TBLPROPERTIES ({notes})" if notes else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {q} {noted} AS {query}")
        return self.spark.table(f"{layer}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        """The table as the catalog names it."""
        return self.spark.table(f"{layer}.{name}")

    def version(self, layer: str, name: str) -> str | None:
        """The qualified name of a partitioned table's current version; None
        for other tables and views."""
        return self._noted(layer, name, VERSION)

    def content(self, layer: str, name: str) -> str | None:
        """What the table was noted to be made of; None if it is not there."""
        return self._noted(layer, name, CONTENT) if self.exists(layer, name) else None

    def _noted(self, layer: str, name: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()
        return next((r["value"] for r in rows if r["key"] == key), None)

    def snapshot(self, layer: str, name: str) -> DataFrame:
        """The current version of a table, pinned: it keeps reading the same
        folders after the table, or some of its partitions, are published
        again."""
        table = self.table(layer, name)
        version = self.version(layer, name)
        pinned = self.spark.table(version) if version else self.spark.read.parquet(self.location(layer, name))
        return pinned.select(*table.columns)

    def partition_locations(self, version: str) -> dict[str, str]:
        """Partition value -> folder, one entry per partition of a version
        partitioned by one column (a count bounded by the partitioning)."""
        out = {}
        for (spec,) in self.spark.sql(f"SHOW PARTITIONS {version}").collect():
            col, value = spec.split("=", 1)
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {version} PARTITION ({col}='{value}')").collect()
            out[value] = next(r[1] for r in rows if r[0] == "Location")
        return out

    def publish_partitions(
        self, df: DataFrame, layer: str, name: str, column: str, values: list[str], content: str | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Replace only the partitions ``column`` in ``values`` of a published
        partitioned table with the rows of ``df`` (which holds rows of those
        partitions only).

        Only those rows are written.  The new version takes their folders and
        the current version's folders of every other partition; a listed
        partition without rows is left out.  All change for readers at once.
        The note of what the table was made of stays unless ``content`` is given.
        ``in_place`` is that of ``publish_table``.
        """
        path = self.new_version_path(layer, name)
        self._write_partitions(df, path, [column], in_place)
        current = self.version(layer, name)
        schema = self.spark.table(current).schema
        version = self._register_version(layer, name, path, schema, [column])
        self.spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
        kept = "".join(
            f" PARTITION ({column}='{value}') LOCATION '{folder}'"
            for value, folder in self.partition_locations(current).items()
            if value not in values
        )
        if kept:
            self.spark.sql(f"ALTER TABLE {version} ADD{kept}")
        if content is None:
            content = self.content(layer, name) or ""
        return self.publish_view(layer, name, f"SELECT {_columns(df)} FROM {version}", version, content)

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(f"{layer}.{name} has no location")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")
