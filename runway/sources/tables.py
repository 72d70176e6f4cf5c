"""Layered tables in the session catalog: raw, enriched, curated and insights.

Each layer is one database with an explicit location under a shared root.
Raw tables accumulate appended polls; enriched and curated tables are
rebuilt. Flight tables are partitioned by ``flight_day``, a key made from
``scheduleDate``, so a refresh can rewrite only the dates it touched while
``scheduleDate`` itself stays an ordinary column with its exact text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.session import ensure_checkpoint_dir


FLIGHT_DAY = "flight_day"
FLIGHT_PARTITIONS = (FLIGHT_DAY,)


def by_day(flights: DataFrame) -> DataFrame:
    """Add the partition key of flight tables: ``d`` and the schedule date text, or ``none`` for a NULL date.

    A partition value cannot hold an empty text; the prefix keeps it apart from NULL.
    """
    return flights.withColumn(FLIGHT_DAY, F.coalesce(F.concat(F.lit("d"), F.col("scheduleDate")), F.lit("none")))


class SchemaConflict(ValueError):
    """A batch changes the type of a column the table already has."""


@dataclass(frozen=True)
class Lakehouse:
    """Database names of the four layers and the folder that holds them."""

    root: str
    raw: str = "raw"
    enriched: str = "enriched"
    curated: str = "curated"
    insights: str = "insights"

    @classmethod
    def fresh(cls, root: str, tag: str) -> "Lakehouse":
        """A lakehouse whose databases carry ``tag``, for isolated runs."""
        return cls(root=root, raw=f"raw_{tag}", enriched=f"enriched_{tag}", curated=f"curated_{tag}",
                   insights=f"insights_{tag}")

    def layers(self) -> tuple[str, ...]:
        return (self.raw, self.enriched, self.curated, self.insights)

    def table(self, layer: str, name: str) -> str:
        return f"`{getattr(self, layer)}`.`{name}`"

    def ensure_namespaces(self, spark: SparkSession) -> None:
        """Create the four databases if absent."""
        for db in self.layers():
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")


def rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """Group rows of one table partition into few files before a partitioned write.

    The ``rebalance`` hint lets adaptive execution merge small outputs and split
    a hot partition value over several tasks, so a busy date neither becomes
    one straggler task nor thousands of tiny files.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the catalog has table ``name``."""
    return spark.catalog.tableExists(name.replace("`", ""))


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


def append_evolve(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to table ``name``, adding columns the table lacks.

    New columns are added to the stored table first (earlier rows read them as
    NULL); columns the batch lacks are written as NULL. A batch that changes
    the type of an existing column raises ``SchemaConflict`` before anything
    is written.
    """
    if not table_exists(spark, name):
        writer = rebalanced(df, partition_by).write.format("parquet").mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        return
    stored = {f.name: f.dataType for f in spark.table(name).schema.fields}
    for f in df.schema.fields:
        if f.name in stored and stored[f.name] != f.dataType:
            raise SchemaConflict(f"{name}.{f.name}: {stored[f.name].simpleString()} -> {f.dataType.simpleString()}")
    added = [f for f in df.schema.fields if f.name not in stored]
    if added:
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name.replace("`", ""))
    order = [f.name for f in spark.table(name).schema.fields]
    aligned = df.select(*[
        F.col(c) if c in df.columns else F.lit(None).cast(stored.get(c, T.StringType())).alias(c) for c in order
    ])
    stored_parts = partition_columns(spark, name)
    writer = rebalanced(aligned, stored_parts).write.format("parquet").mode("append")
    if stored_parts:
        writer = writer.partitionBy(*stored_parts)
    writer.saveAsTable(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a catalog table, in partition order."""
    return [c.name for c in spark.catalog.listColumns(name.replace("`", "")) if c.isPartition]


def overwrite_evolve(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                     reads_target: bool = False) -> None:
    """Replace every row of ``name`` with ``df``, keeping the union of old and new columns.

    Old columns come first in their old order (NULL when ``df`` lacks them),
    then the new ones.
    """
    if table_exists(spark, name):
        old = spark.table(name).schema.fields
        old_names = [f.name for f in old]
        cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in old]
        cols += [F.col(c) for c in df.columns if c not in old_names]
        df = df.select(*cols)
    overwrite_table(spark, df, name, partition_by, reads_target)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                    reads_target: bool = False) -> None:
    """Replace every row of ``name`` with ``df``.

    Set ``reads_target`` when ``df`` is computed from the table it replaces:
    its lineage is then cut with a reliable checkpoint in the shared
    checkpoint folder before the old files are removed.
    """
    if reads_target:
        ensure_checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    writer = rebalanced(df, partition_by).write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...],
                         reads_target: bool = False) -> None:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    if not table_exists(spark, name):
        overwrite_table(spark, df, name, partition_by)
        return
    if reads_target:
        ensure_checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    order = [f.name for f in spark.table(name).schema.fields]
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rebalanced(df.select(*order), partition_by).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
