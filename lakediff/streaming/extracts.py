"""Keep the target in step with extracts while their files are still landing.

Rows stream in by arrival, not by extract: a file of extract 3 may land days
after extract 7. Each micro-batch is appended to a landing table as it comes
(written under the batch id, so a replayed batch overwrites its own output
instead of duplicating it). Its rows are not parted by extract, for which each
task would have to sort all of its rows; files that arrive together hold few
extracts, so Parquet's statistics tell what to skip. An extract is applied only as a
whole, once it is not likely to change: when the highest arrival time seen has
passed the extract's due date by more than the lateness allowance. Rows that
come later still count: if they tell anything new about an applied extract, it
and all after it are applied again from the state before. Complete
extracts are applied in order with the same resumable fold as the batch job,
whose progress log records every applied extract, so a restart neither skips
nor repeats one. Repeated files change nothing, because ingest collapses
identical rows. When the input ends, :func:`finish` applies the remaining
extracts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from lakediff.operators import ingest
from lakediff.operators.sequence import applied_changes, completed_states, reopen, sync_sequence
from lakediff.session import new_run_dir, path_exists
from lakediff.sources.patients import EXTRACT_SCHEMA, KEY, TRACKED, read_target

RUN_DATE = "2024-01-01"
LAST_EXTRACT = 31
LATENESS_DAYS = 7
HWM_SCHEMA = "batch_id long, high_water long"
LANDING_SCHEMA = StructType([*EXTRACT_SCHEMA.fields, StructField("batch_id", LongType())])


def complete_extracts(high_water: int | None, run_date: str, last: int, lateness_days: int) -> list[int]:
    """Extracts whose lateness window closed before ``high_water`` (microseconds since 1970, UTC)."""
    if high_water is None:
        return []
    days = (high_water / 86_400_000_000) - (dt.date.fromisoformat(run_date) - dt.date(1970, 1, 1)).days
    return [n for n in range(1, last + 1) if n + 1 + lateness_days <= days]


class ExtractSync:
    """``foreachBatch`` sink that lands rows and applies complete extracts."""

    def __init__(self, spark: SparkSession, seed: DataFrame, run_dir: str, run_date: str = RUN_DATE,
                 last: int = LAST_EXTRACT, lateness_days: int = LATENESS_DAYS):
        self.spark = spark
        self.seed = seed
        self.run = run_dir
        self.run_date = run_date
        self.last = last
        self.lateness_days = lateness_days
        self.landing = f"{run_dir}/landing"
        self.hwm = f"{run_dir}/_high_water"

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(LANDING_SCHEMA).parquet(self.landing)

    def _apply(self, numbers: list[int]) -> str | None:
        if not numbers:
            return None
        done = completed_states(self.spark, self.run)
        if all(n in done for n in numbers):
            return done[max(numbers)]
        # Written once: every pass of the sequence reads its extracts again.
        rows = self._landed().filter(F.col("extract_no").isin([n for n in numbers if n not in done]))
        keys = self.spark.read.schema(ingest.KEY_TABLE_SCHEMA).parquet(ingest.write_key_table(rows, f"{self.run}/pending"))
        clean = keys.filter(~F.col("held")).select("extract_no", KEY, *TRACKED)
        held = keys.filter(F.col("held")).select("extract_no", KEY)
        seed = ingest.seed_state(self.seed)
        return sync_sequence(self.spark, seed, clean, held, numbers, self.run_date, self.run, KEY, TRACKED, "safe", count_changes=True)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = f"{self.landing}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(out)
        self._reopen(batch_id)
        top = batch.agg(F.unix_micros(F.max("received_at"))).first()[0]
        self.spark.createDataFrame([(batch_id, top)], HWM_SCHEMA).write.mode("overwrite").parquet(
            f"{self.hwm}/batch_id={batch_id}"
        )
        high = self.spark.read.schema(HWM_SCHEMA).parquet(self.hwm).agg(F.max("high_water")).first()[0]
        self._apply(complete_extracts(high, self.run_date, self.last, self.lateness_days))

    def _reopen(self, batch_id: int) -> None:
        """Voids the states that rows of this batch change after the fact."""
        applied = [n for n in completed_states(self.spark, self.run) if n > 0]
        if not applied:
            return
        rows = self._landed().filter(F.col("extract_no").isin(applied) & F.col(KEY).isNotNull())
        told = lambda rows: rows.select("extract_no", KEY, *TRACKED)
        new = told(rows.filter(F.col("batch_id") == batch_id)).subtract(told(rows.filter(F.col("batch_id") != batch_id)))
        first = new.agg(F.min("extract_no")).first()[0]
        if first is not None:
            reopen(self.spark, self.run, first)

    def finish(self) -> str:
        """Applies every extract after the input has ended; the final state's folder."""
        if path_exists(self.spark, self.landing):
            path = self._apply(list(range(1, self.last + 1)))
            if path:
                return path
        seed = ingest.seed_state(self.seed)
        empty = self.spark.createDataFrame([], "extract_no int, patientid bigint, age int, gender int, ethnicity int")
        return sync_sequence(self.spark, seed, empty, empty.select("extract_no", KEY), list(range(1, self.last + 1)),
                             self.run_date, self.run, KEY, TRACKED, "safe", count_changes=True)

    def progress(self) -> DataFrame:
        """One row per extract: the rows read from the stream, and what its one valid application did.

        A replayed micro-batch overwrites its own rows, and the counts of an application lie in the
        state that it wrote and count with it, so neither depends on where the stream stopped.
        """
        read = self._landed().groupBy("extract_no").agg(F.count(F.lit(1)).alias("rows_read")) if path_exists(self.spark, self.landing) else None
        applied = applied_changes(self.spark, self.run)
        if read is None:
            return applied.select("extract_no", F.lit(0).cast("long").alias("rows_read"), "inserted", "updated", "deleted", "rows_after")
        return applied.join(read, "extract_no", "left").select("extract_no", F.coalesce("rows_read", F.lit(0)).alias("rows_read"), "inserted", "updated", "deleted", "rows_after")


def start_extract_stream(spark: SparkSession, landing_dir: str, sink: ExtractSync, files_per_batch: int | None = None) -> StreamingQuery:
    """Starts streaming the files in ``landing_dir`` from where the last stream of the sink's folder
    stopped; it ends with the files that are there. It may be stopped at any time."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir).writeStream.foreachBatch(sink)
    return stream.option("checkpointLocation", f"{sink.run}/_checkpoint").trigger(availableNow=True).start()


def run_extract_stream(spark: SparkSession, landing_dir: str, seed: DataFrame, run_dir: str,
                       last: int = LAST_EXTRACT, files_per_batch: int | None = None) -> DataFrame:
    """Streams every extract file landing in ``landing_dir`` through
    :class:`ExtractSync`, starting from the target rows ``seed``, then finishes.

    Rerunning with the same ``run_dir`` resumes from the stream checkpoint and
    the sequence's progress log. ``last`` is the last extract to apply; a
    micro-batch takes all files that are there unless ``files_per_batch`` is given.
    """
    sink = ExtractSync(spark, seed, run_dir, last=last)
    start_extract_stream(spark, landing_dir, sink, files_per_batch).awaitTermination()
    return read_target(spark, sink.finish())


def extract_stream_progress(spark: SparkSession, landing_dir: str, seed: DataFrame, run_dir: str, last: int = LAST_EXTRACT,
                            files_per_batch: int | None = None) -> DataFrame:
    """Streams what is left of ``landing_dir`` like :func:`run_extract_stream` and returns the progress table, stored in ``run_dir``."""
    run_extract_stream(spark, landing_dir, seed, run_dir, last, files_per_batch)
    path = f"{run_dir}/progress/{uuid.uuid4().hex[:8]}"
    progress = ExtractSync(spark, seed, run_dir, last=last).progress()
    progress.write.parquet(path)
    return spark.read.schema(progress.schema).parquet(path)


def stream_extract_sync(spark: SparkSession, landing_dir: str, seed: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Final target after streaming all extract files in ``landing_dir``, late and repeated ones included."""
    return run_extract_stream(spark, landing_dir, seed, run_dir or new_run_dir(spark, "stream-sync"))
