"""Warehouse metadata inputs, read with declared schemas.

Table metadata documents are JSON text, one document per row. They are parsed
with ``from_json`` against :data:`DOCUMENT_SCHEMA`, never by schema inference:
snapshot ids stay exact 64-bit integers, string maps (``properties``,
``summary``) stay maps, and optional fields simply read as NULL. Parsing is a
per-row expression, so it runs in the scan's tasks with no shuffle.

Manifest lists and manifest entries are flat tables with one row per listed
manifest and per file entry; they are read in one scan each, whatever the
number of manifests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakediff.sources.patients import table_path

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("sequence-number", LongType()),
        StructField("snapshot-id", LongType()),
        StructField("parent-snapshot-id", LongType()),
        StructField("timestamp-ms", LongType()),
        StructField("summary", MapType(StringType(), StringType())),
        StructField("manifest-list", StringType()),
    ]
)

DOCUMENT_SCHEMA = StructType(
    [
        StructField("location", StringType()),
        StructField("last-updated-ms", LongType()),
        StructField("properties", MapType(StringType(), StringType())),
        StructField("current-snapshot-id", LongType()),
        StructField("snapshots", ArrayType(SNAPSHOT_SCHEMA)),
        StructField(
            "snapshot-log",
            ArrayType(StructType([StructField("timestamp-ms", LongType()), StructField("snapshot-id", LongType())])),
        ),
        StructField(
            "metadata-log",
            ArrayType(StructType([StructField("timestamp-ms", LongType()), StructField("metadata-file", StringType())])),
        ),
        StructField("_corrupt", StringType()),
    ]
)

DOCUMENTS_TABLE_SCHEMA = StructType(
    [
        StructField("metadata_path", StringType()),
        StructField("table_name", StringType()),
        StructField("written_at", TimestampType()),
        StructField("document", StringType()),
    ]
)

MANIFEST_LISTS_SCHEMA = StructType(
    [
        StructField("manifest_list_path", StringType()),
        StructField("manifest_path", StringType()),
        StructField("manifest_length", LongType()),
        StructField("partition_spec_id", IntegerType()),
        StructField("content", IntegerType()),
        StructField("sequence_number", LongType()),
        StructField("min_sequence_number", LongType()),
        StructField("added_snapshot_id", LongType()),
    ]
)

DATA_FILE_SCHEMA = StructType(
    [
        StructField("content", IntegerType()),
        StructField("file_path", StringType()),
        StructField("file_format", StringType()),
        StructField("partition", StructType([StructField("event_date", StringType())])),
        StructField("record_count", LongType()),
        StructField("file_size_in_bytes", LongType()),
    ]
)

MANIFEST_ENTRIES_SCHEMA = StructType(
    [
        StructField("manifest_path", StringType()),
        StructField("status", IntegerType()),
        StructField("snapshot_id", LongType()),
        StructField("sequence_number", LongType()),
        StructField("file_sequence_number", LongType()),
        StructField("data_file", DATA_FILE_SCHEMA),
    ]
)

DESCRIPTIONS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_no", IntegerType()),
        StructField("col_name", StringType()),
        StructField("data_type", StringType()),
        StructField("comment", StringType()),
    ]
)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw metadata documents: ``(metadata_path, table_name, written_at, document)``."""
    return spark.read.schema(DOCUMENTS_TABLE_SCHEMA).parquet(table_path(tables_dir, "metadata_documents"))


def parse_documents(raw: DataFrame) -> DataFrame:
    """Adds ``doc``, the document parsed with :data:`DOCUMENT_SCHEMA`.

    A document that is not valid JSON parses to a struct whose ``_corrupt``
    field holds the original text; :func:`parsed_ok` tells the two apart.
    """
    doc = F.from_json(
        F.col("document"),
        DOCUMENT_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    return raw.withColumn("doc", doc)


def parsed_ok(doc: str = "doc"):
    """True for documents that parsed into a JSON object."""
    return F.col(doc).isNotNull() & F.col(f"{doc}._corrupt").isNull()


def read_manifest_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest named by every manifest list, in one scan.

    A manifest list names each manifest once; rows repeated for the same
    (list, manifest) pair are copies and are collapsed so joins do not fan out.
    """
    rows = spark.read.schema(MANIFEST_LISTS_SCHEMA).parquet(table_path(tables_dir, "manifest_lists"))
    return rows.dropDuplicates(["manifest_list_path", "manifest_path"])


def read_manifest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file entry of every manifest, in one scan."""
    return spark.read.schema(MANIFEST_ENTRIES_SCHEMA).parquet(table_path(tables_dir, "manifest_entries"))


def read_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ``DESCRIBE FORMATTED`` output rows, one per (table, row number)."""
    rows = spark.read.schema(DESCRIPTIONS_SCHEMA).parquet(table_path(tables_dir, "table_descriptions"))
    return rows.dropDuplicates(["table_name", "row_no"])
