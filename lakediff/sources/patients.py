"""Patient seed and extract tables, read with explicit schemas.

Declaring the schema keeps types stable whatever the files say (the key is a
64-bit integer; change dates stay strings) and avoids a schema-inference pass
over the largest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "patientid"
TRACKED = ["age", "gender", "ethnicity"]
AUDIT = ["action", "sat_end_dts"]
TARGET_COLUMNS = [KEY, *TRACKED, *AUDIT]

TARGET_SCHEMA = StructType(
    [
        StructField("patientid", LongType()),
        StructField("age", IntegerType()),
        StructField("gender", IntegerType()),
        StructField("ethnicity", IntegerType()),
        StructField("action", StringType()),
        StructField("sat_end_dts", StringType()),
    ]
)

EXTRACT_SCHEMA = StructType(
    [
        StructField("extract_no", IntegerType()),
        StructField("patientid", LongType()),
        StructField("age", IntegerType()),
        StructField("gender", IntegerType()),
        StructField("ethnicity", IntegerType()),
        StructField("site_code", StringType()),
        StructField("source_file", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

CLEAN_EXTRACT_SCHEMA = StructType(
    [
        StructField("extract_no", IntegerType()),
        StructField("patientid", LongType()),
        StructField("age", IntegerType()),
        StructField("gender", IntegerType()),
        StructField("ethnicity", IntegerType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial target rows (``patient_seed``)."""
    return spark.read.schema(TARGET_SCHEMA).parquet(table_path(tables_dir, "patient_seed"))


def read_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered extract rows (``patient_extracts``), in arrival order."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(table_path(tables_dir, "patient_extracts"))


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """A saved target state, partitioned by ``sat_end_dts`` on disk."""
    return spark.read.schema(TARGET_SCHEMA).parquet(path).select(*TARGET_COLUMNS)
