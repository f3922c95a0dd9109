"""Catalog tables for the target: create, drop, load, refill and views.

The target is a Parquet table partitioned by its change date. Tables are
created as external tables at a location chosen by the caller (below the
shared folder), so dropping the catalog entry never removes data that another
run may still read; each run writes to its own fresh location instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakediff.session import new_run_dir
from lakediff.sources.metadata_folder import source_file

# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS``; external data stays where it is."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: list[str],
    location: str,
    properties: dict[str, str] | None = None,
) -> None:
    """Replaces ``name`` by an empty typed Parquet table partitioned by ``partition_by``.

    Partition columns go last, as Spark requires. Properties are stored with
    the table (write-mode properties have no effect on a Parquet table).
    """
    drop_table(spark, name)
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data, *parts])
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)}) LOCATION '{location}'{props}"
    )


def insert_select(spark: SparkSession, name: str, df: DataFrame, sort_by: list[str], overwrite: bool = False) -> None:
    """Loads ``df`` into ``name`` by column position, sorted within each written file.

    The sort is local to each task (``sortWithinPartitions``), so it costs no
    extra shuffle; a global order would not change which rows are stored.
    """
    target_cols = spark.table(name).columns
    part_cols = [
        r.name for r in spark.catalog.listColumns(name) if r.isPartition
    ]
    ordered = df.select(*target_cols)
    ordered.sortWithinPartitions(*part_cols, *sort_by).write.insertInto(name, overwrite=overwrite)


def reload_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Empties a staging table and refills it with ``df``; returns the table.

    The table is created at its first use and stays where it is from then on. ``df`` must
    not read it, and a DataFrame of the table is good until the next refill.
    """
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet LOCATION '{new_run_dir(spark, 'staging')}'")
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name)


def stored_partitions(spark: SparkSession, path: str, column: str) -> DataFrame:
    """The partition folders of a stored table with the rows in their files: (``column``, ``rows``).

    The value comes from the folder's name, as text; the files' own columns are not read.
    """
    files = spark.read.schema("_none int").parquet(path, recursiveFileLookup=True).select(source_file().alias("file"))
    value = F.regexp_extract("file", f"/{column}=([^/]*)/[^/]*$", 1)
    return files.groupBy(F.when(value != NULL_PARTITION, F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))).alias(column)).agg(F.count(F.lit(1)).alias("rows"))


def replace_view(spark: SparkSession, name: str, sql: str) -> None:
    """Points a stable view name at a new query, defined in SQL so dependent views follow it."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {sql}")
