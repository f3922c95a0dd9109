"""Load extract files as they were delivered: compressed CSV, some lines damaged.

A file stream keeps track of what it has read, so each file is loaded exactly once however
often the job runs or stops. Lines that don't fit the declared columns are kept with
their text and file instead of stopping the load or slipping in as NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakediff.sources.metadata_folder import source_file

FIELDS = "patientid long, age int, gender int, ethnicity int, site_code string"
STORED = f"{FIELDS}, line string, file string, rejected boolean"


def load_delivered_files(spark: SparkSession, folder: str, run_dir: str) -> None:
    """Loads the CSV files anywhere below ``folder`` that earlier runs in ``run_dir`` haven't loaded.

    Files have a header and the columns of ``FIELDS``; ``null`` is NULL. A line is rejected if it has
    more or fewer fields or if a number can't be read.
    """
    reader = spark.readStream.schema(f"{FIELDS}, line string").options(
        header=True, nullValue="null", mode="PERMISSIVE", columnNameOfCorruptRecord="line", recursiveFileLookup=True
    )
    lines = reader.csv(folder).select("*", source_file().alias("file"), F.col("line").isNotNull().alias("rejected"))
    stream = lines.writeStream.format("parquet").partitionBy("rejected").option("checkpointLocation", f"{run_dir}/_checkpoint")
    stream.trigger(availableNow=True).start(f"{run_dir}/lines").awaitTermination()


def _stored(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{run_dir}/lines")


def loaded_rows(spark: SparkSession, run_dir: str) -> DataFrame:
    """All rows loaded so far, with the file of each."""
    return _stored(spark, run_dir).where("not rejected").drop("line", "rejected")


def rejected_lines(spark: SparkSession, run_dir: str) -> DataFrame:
    """The text and file of every rejected line."""
    return _stored(spark, run_dir).where("rejected").select("file", "line")


def load_report(spark: SparkSession, run_dir: str, origin: str) -> DataFrame:
    """What was loaded of each file: (extract_no, source_file, rows_loaded, null_keys, lines_rejected).

    Files lie at ``extract_no=<n>/<path>``; their ``source_file`` is ``origin`` and that path.
    """
    place = r"/extract_no=(\d+)/(.*)$"
    return _stored(spark, run_dir).groupBy("file").agg(
        F.count_if(~F.col("rejected")).alias("rows_loaded"),
        F.count_if(~F.col("rejected") & F.col("patientid").isNull()).alias("null_keys"),
        F.count_if("rejected").alias("lines_rejected"),
    ).select(
        F.regexp_extract("file", place, 1).cast("int").alias("extract_no"), F.concat(F.lit(origin), F.regexp_extract("file", place, 2)).alias("source_file"),
        "rows_loaded", "null_keys", "lines_rejected",
    )
