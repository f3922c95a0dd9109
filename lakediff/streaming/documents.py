"""Track each table's newest metadata document as documents stream in.

The state table holds one compact row per table (path, update time, current
snapshot), never the documents themselves. Each micro-batch reduces its
documents to one candidate per table, unions them with the previous state and
keeps the newest per table by ``last-updated-ms`` (then path), so a document
that arrives after a newer one never replaces it. Every state version is
written to its own folder named by batch id and recorded in a progress log
afterwards; a restart resumes from the stream checkpoint and the newest
recorded version, and a replayed batch simply rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakediff.operators import documents as D
from lakediff.session import new_run_dir, path_exists
from lakediff.sources.metadata import DOCUMENTS_TABLE_SCHEMA, parse_documents

STATE_SCHEMA = "table_name string, metadata_path string, updated_ms bigint, current_snapshot_id bigint"
PROGRESS_SCHEMA = "batch_id long, path string"


def newest(rows: DataFrame) -> DataFrame:
    """One row per table: greatest ``updated_ms``, then greatest path."""
    order = F.struct("updated_ms", "metadata_path")
    best = rows.groupBy("table_name").agg(
        F.max_by(F.struct("metadata_path", "updated_ms", "current_snapshot_id"), order).alias("b")
    )
    return best.select("table_name", "b.metadata_path", "b.updated_ms", "b.current_snapshot_id")


class LatestDocuments:
    """``foreachBatch`` sink that upserts the per-table state."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run = run_dir
        self.progress = f"{run_dir}/_progress"

    def current_path(self, before: int | None = None) -> str | None:
        if not path_exists(self.spark, self.progress):
            return None
        log = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress)
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        row = log.orderBy(F.desc("batch_id")).select("path").first()
        return row[0] if row else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = D.documents_ok(parse_documents(batch))
        cand = parsed.select(
            "table_name",
            "metadata_path",
            F.col("doc.`last-updated-ms`").alias("updated_ms"),
            D.current_snapshot_id().alias("current_snapshot_id"),
        )
        prev = self.current_path(before=batch_id)
        if prev is not None:
            cand = cand.unionByName(self.spark.read.schema(STATE_SCHEMA).parquet(prev))
        out = f"{self.run}/state/batch_id={batch_id}"
        newest(cand).write.mode("overwrite").parquet(out)
        self.spark.createDataFrame([(batch_id, out)], PROGRESS_SCHEMA).write.mode("append").parquet(self.progress)

    def state(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(path)


def run_document_stream(spark: SparkSession, landing_dir: str, run_dir: str) -> DataFrame:
    """Streams the document files landing in ``landing_dir`` through
    :class:`LatestDocuments`; the resulting state.

    Files are picked up in landing order, one per micro-batch. Rerunning with
    the same ``run_dir`` resumes from the stream checkpoint.
    """
    sink = LatestDocuments(spark, run_dir)
    stream = spark.readStream.schema(DOCUMENTS_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{run_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.state()


def stream_latest_documents(spark: SparkSession, landing_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each table's newest document after streaming every document file in ``landing_dir``."""
    st = run_document_stream(spark, landing_dir, run_dir or new_run_dir(spark, "stream-documents"))
    return st.select(
        "table_name", "metadata_path", D.millis_ts(F.col("updated_ms")).alias("last_updated"), "current_snapshot_id"
    )
