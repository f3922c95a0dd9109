"""A stored log of all inserts, updates and deletes, which only ever grows.

Each append is a folder of its own with the changes of the extracts that the log did not
have yet. It counts once an empty marker file names it, so a stopped append leaves nothing
behind that is read, and appending the same extracts again writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakediff.operators.sequence import resolve_changes, stamp_for
from lakediff.operators.timeline import change_log, sync_timeline
from lakediff.session import list_files, touch

LOG_SCHEMA = "extract_no int, patientid bigint, action string, age int, gender int, ethnicity int, change_date string"


def _appends(spark: SparkSession, log_dir: str) -> dict[int, str]:
    """Last extract of each recorded append, and its folder."""
    names = list_files(spark, f"{log_dir}/_appended")
    return {int(name.split("-")[0]): f"{log_dir}/changes/{name}" for name in sorted(names, reverse=True) if name[:1].isdigit()}


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All changes appended so far."""
    folders = sorted(_appends(spark, log_dir).values())
    return spark.read.schema(LOG_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LOG_SCHEMA)


def append_changes(
    spark: SparkSession, log_dir: str, seed_state: DataFrame, extract_keys: DataFrame, upto: int, run_date: str, key: str, cols: list[str]
) -> DataFrame:
    """Appends the changes of the extracts after the last logged one, up to ``upto``; returns the log.

    ``extract_keys`` has one row per extract and key with ``cols`` and ``held``; only extracts that
    are new to the log are read. They are compared with the state that the log itself gives,
    so nothing but the seed and the log has to be kept.
    """
    last = max(_appends(spark, log_dir), default=0)
    if upto > last:
        state = resolve_changes(seed_state, read_log(spark, log_dir), key, cols, last) if last else seed_state
        newer = extract_keys.where((F.col("extract_no") > last) & (F.col("extract_no") <= upto)).withColumn("extract_no", F.col("extract_no") - last)
        changes = change_log(sync_timeline(state, newer, None, key, cols, upto - last, stamp_for(run_date, last)), key, cols, stamp_for(run_date, last))
        name = f"{upto:05d}-{uuid.uuid4().hex[:8]}"
        changes.withColumn("extract_no", F.col("extract_no") + last).hint("rebalance", "extract_no").write.parquet(f"{log_dir}/changes/{name}")
        touch(spark, f"{log_dir}/_appended/{name}")
    return read_log(spark, log_dir)
