"""Warehouse metadata jobs: documents, snapshots, manifests, files and storage.

Inputs are flat images of a table format's metadata: ``metadata_documents``
(one JSON document per row), ``manifest_lists``, ``manifest_entries`` and
``table_descriptions``. Every job reads them whole; nothing is collected to
the driver except the single snapshot id that ``snapshot_report_for_id`` is
asked about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakediff.operators import documents as D
from lakediff.operators import manifests as M
from lakediff.operators.compaction import compaction_groups
from lakediff.session import new_run_dir
from lakediff.sources.metadata_folder import read_metadata_folder
from lakediff.sources.metadata import (
    parse_documents,
    read_descriptions,
    read_documents,
    read_manifest_entries,
    read_manifest_lists,
)

RETAIN_DAYS = 5
AS_OF_INSTANT = "2024-04-01 00:00:00"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_documents(read_documents(spark, tables_dir))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_documents(_parsed(spark, tables_dir))


def _snaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.snapshots(_latest(spark, tables_dir))


def _entries(spark: SparkSession, tables_dir: str, snaps: DataFrame) -> DataFrame:
    sm = M.snapshot_manifests(snaps, read_manifest_lists(spark, tables_dir))
    return M.file_entries(sm, read_manifest_entries(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of each table's current snapshot (latest document)."""
    return _snaps(spark, tables_dir).filter("is_current")


def _live_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir)
    return M.live_files(_entries(spark, tables_dir, cur), ["table_name"])


def _storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir)
    files = M.live_files(_entries(spark, tables_dir, cur), ["table_name"])
    return M.storage_summary(cur, files)


# ---------------------------------------------------------------- documents


def parse_metadata_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of every document; documents that fail to parse go to a reject table."""
    parsed = _parsed(spark, tables_dir)
    D.rejected_documents(parsed).write.parquet(f"{new_run_dir(spark, 'documents')}/rejected")
    return D.header(parsed)


def latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest surviving document of every table."""
    return D.newest_summary(_parsed(spark, tables_dir))


def table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot each table's latest document lists."""
    return D.table_snapshots(_latest(spark, tables_dir))


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary counters of every listed snapshot."""
    return D.snapshot_counters(_snaps(spark, tables_dir))


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot log of every table, flagged by current ancestry."""
    return D.table_history(_latest(spark, tables_dir))


def metadata_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier metadata files each document logs."""
    return D.metadata_log(_parsed(spark, tables_dir)).drop("table_name")


def missing_logged_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged metadata files that are no longer stored."""
    return D.missing_logged_metadata(_parsed(spark, tables_dir))


def snapshot_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent chain of each table's current snapshot."""
    return D.snapshot_lineage(_latest(spark, tables_dir))


def orphaned_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed snapshots off the current line of ancestry."""
    return D.orphaned_snapshots(_latest(spark, tables_dir))


def snapshot_as_of_time(spark: SparkSession, tables_dir: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """The snapshot current at ``instant`` in each table's own history."""
    return D.snapshot_as_of(_latest(spark, tables_dir), instant)


def write_mode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables with unknown or disagreeing row-level write modes."""
    return D.write_mode_audit(_latest(spark, tables_dir))


def table_commit_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit counts, operations and gaps per table."""
    return D.commit_cadence(_latest(spark, tables_dir))


def daily_commit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits per day and operation across the warehouse."""
    return D.daily_commit_activity(_latest(spark, tables_dir))


def expire_snapshots_plan(spark: SparkSession, tables_dir: str, retain_days: int = RETAIN_DAYS) -> DataFrame:
    """Which listed snapshots a retention age would remove."""
    return D.expiry_plan(_latest(spark, tables_dir), retain_days).drop("manifest_list")


# ---------------------------------------------------------------- catalog descriptions


def describe_table_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location, current snapshot and properties from each catalog description."""
    return D.describe_properties(read_descriptions(spark, tables_dir))


def documents_matching_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose current snapshot is the one the description reports."""
    desc = D.describe_properties(read_descriptions(spark, tables_dir)).select(
        "table_name", F.col("current_snapshot_id").alias("_described")
    )
    docs = D.header(_parsed(spark, tables_dir)).select("table_name", "metadata_path", "current_snapshot_id")
    j = docs.join(desc, "table_name")
    return j.filter(F.col("current_snapshot_id").eqNullSafe(F.col("_described"))).select(
        "table_name", "metadata_path", "current_snapshot_id"
    )


def description_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables whose description and newest document disagree on the current snapshot."""
    desc = D.describe_properties(read_descriptions(spark, tables_dir)).select(
        "table_name", F.col("current_snapshot_id").alias("described_snapshot_id")
    )
    latest = D.newest_summary(_parsed(spark, tables_dir)).select(
        "table_name", F.col("current_snapshot_id").alias("latest_snapshot_id")
    )
    j = desc.join(latest, "table_name")
    return j.filter(~F.col("described_snapshot_id").eqNullSafe(F.col("latest_snapshot_id")))


# ---------------------------------------------------------------- manifests and files


def snapshot_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests named by every listed snapshot's manifest list."""
    sm = M.snapshot_manifests(_snaps(spark, tables_dir), read_manifest_lists(spark, tables_dir))
    return sm.select(
        "table_name", "snapshot_id", "manifest_path", "content", "added_snapshot_id",
        F.col("manifest_sequence_number").alias("sequence_number"), "manifest_length",
    )


FILE_ENTRY_COLUMNS = [
    "table_name", "snapshot_id", "manifest_path", "file_path", "status", "content",
    "entry_snapshot_id", "data_sequence_number", "record_count", "file_size_in_bytes",
]


def snapshot_file_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded file entry of every listed snapshot."""
    return _entries(spark, tables_dir, _snaps(spark, tables_dir)).select(*FILE_ENTRY_COLUMNS)


def snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of each latest document with its current snapshot's decoded entries."""
    latest = _latest(spark, tables_dir).select(
        "table_name",
        "metadata_path",
        F.col("doc.location").alias("location"),
        D.millis_ts(F.col("doc.`last-updated-ms`")).alias("last_updated"),
        "doc",
    )
    cur = D.snapshots(latest).filter("is_current").drop("metadata_path")
    cur = cur.join(latest.drop("doc"), "table_name")
    e = _entries(spark, tables_dir, cur)
    return e.select(
        "table_name", "metadata_path", "location", "last_updated", "snapshot_id", "parent_id",
        "sequence_number", "manifest_path", "file_path", "status", "content", "entry_snapshot_id",
    )


def report_for_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: int) -> DataFrame:
    """The report for one snapshot id, from every document whose current snapshot it is."""
    docs = D.documents_ok(_parsed(spark, tables_dir)).filter(D.current_snapshot_id() == F.lit(snapshot_id).cast("long"))
    header = docs.select(
        "metadata_path",
        "table_name",
        F.col("doc.location").alias("location"),
        D.millis_ts(F.col("doc.`last-updated-ms`")).alias("last_updated"),
        "doc",
    )
    snaps = D.snapshots(header).filter("is_current").select("metadata_path", "snapshot_id", "manifest_list")
    snaps = snaps.join(header.drop("doc"), "metadata_path")
    e = _entries(spark, tables_dir, snaps)
    return e.select(
        "metadata_path", "table_name", "location", "last_updated", "snapshot_id", "manifest_path",
        "file_path", "status", "content", "entry_snapshot_id",
    )


def snapshot_report_for_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for the current snapshot of the most recently updated document.

    The id is one scalar taken from the documents; the report itself is a
    distributed join like :func:`snapshot_report`.
    """
    h = D.header(_parsed(spark, tables_dir)).filter(F.col("current_snapshot_id").isNotNull())
    row = h.orderBy(F.desc("last_updated"), F.desc("metadata_path")).select("current_snapshot_id").first()
    if row is None:
        return report_for_snapshot(spark, tables_dir, -1)
    return report_for_snapshot(spark, tables_dir, int(row[0]))


def table_live_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live data and delete files of every table's current snapshot."""
    return _live_current(spark, tables_dir).select(
        "table_name", "file_path", "content", "file_format", "event_date", "record_count",
        "file_size_in_bytes", "added_snapshot_id",
    )


def table_storage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live files, records, deletes and bytes per table from the manifests."""
    return _storage(spark, tables_dir)


def summary_counter_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported snapshot totals against totals computed from the manifests."""
    snaps = _snaps(spark, tables_dir)
    files = M.live_files(_entries(spark, tables_dir, snaps), ["table_name", "snapshot_id"])
    return M.counter_check(snaps, files)


def small_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions crowded with small live data files."""
    return M.small_files(_live_current(spark, tables_dir))


def compaction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which small live data files of each table partition to rewrite together."""
    return compaction_groups(_live_current(spark, tables_dir))


def partition_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live data files, records and bytes per table partition."""
    return M.partition_stats(_live_current(spark, tables_dir))


def delete_file_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete-file debt of tables with live delete files."""
    return M.delete_pressure(_storage(spark, tables_dir))


def delete_files_per_data_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What readers of each live data file must apply from delete files, to rewrite the worst first."""
    entries = _entries(spark, tables_dir, _current(spark, tables_dir))
    return M.deletes_per_data_file(M.live_files(entries, ["table_name"], more=("data_sequence_number",)))


def daily_table_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live files, records and bytes of every table at the end of every day. Only the manifests of
    snapshots that were current at some day's end are read."""
    latest = _latest(spark, tables_dir)
    days = D.day_end_snapshots(latest)
    snaps = D.snapshots(latest).join(days.select("table_name", "snapshot_id").distinct(), ["table_name", "snapshot_id"], "left_semi")
    return M.daily_storage(days, snaps, M.live_files(_entries(spark, tables_dir, snaps), ["table_name", "snapshot_id"]))


def warehouse_storage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage rolled up to databases."""
    return M.storage_rollup(_storage(spark, tables_dir))


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p95 of live data file sizes per table."""
    return M.approx_size_quantiles(_live_current(spark, tables_dir))


def files_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each snapshot made live or retired compared with its parent."""
    snaps = _snaps(spark, tables_dir)
    return M.files_between(snaps, M.snapshot_manifests(snaps, read_manifest_lists(spark, tables_dir)), read_manifest_entries(spark, tables_dir))


def snapshot_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries by status and live files per listed snapshot."""
    snaps = _snaps(spark, tables_dir)
    sm = M.snapshot_manifests(snaps, read_manifest_lists(spark, tables_dir))
    e = M.file_entries(sm, read_manifest_entries(spark, tables_dir))
    return M.entry_counts(snaps, e, sm)


def manifest_entry_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest file: entries by status and content, live records and bytes."""
    return M.manifest_profile(read_manifest_entries(spark, tables_dir))


def unreferenced_manifest_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest lists no surviving document names."""
    known = M.known_manifest_lists(D.documents_ok(_parsed(spark, tables_dir)))
    return M.unreferenced_lists(read_manifest_lists(spark, tables_dir), known)


def expired_only_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests only unreferenced manifest lists still name."""
    known = M.known_manifest_lists(D.documents_ok(_parsed(spark, tables_dir)))
    return M.expired_only_manifests(read_manifest_lists(spark, tables_dir), known)


def leaked_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that no surviving document leads to as live, whose storage can be freed."""
    docs = D.documents_ok(_parsed(spark, tables_dir))
    locations = docs.select(F.col("doc.location").alias("location"), "table_name").distinct()
    return M.leaked_files(read_manifest_lists(spark, tables_dir), read_manifest_entries(spark, tables_dir), M.known_manifest_lists(docs), locations)


def manifest_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each manifest is shared between manifest lists."""
    return M.manifest_reuse(read_manifest_lists(spark, tables_dir), read_manifest_entries(spark, tables_dir))


def reclaimable_files(spark: SparkSession, tables_dir: str, retain_days: int = RETAIN_DAYS) -> DataFrame:
    """Files that snapshot expiry would free."""
    plan = D.expiry_plan(_latest(spark, tables_dir), retain_days).select(
        "table_name", "snapshot_id", "manifest_list", "expires"
    )
    reach = M.manifest_reach(M.snapshot_manifests(plan, read_manifest_lists(spark, tables_dir)))
    return M.reclaimable(M.file_entries(reach, read_manifest_entries(spark, tables_dir)))


def metadata_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """The file entries of each table's current snapshot, straight from a folder of metadata files.

    Documents that can't be read are listed in a reject table. Of the documents with one
    location the newest counts; a table without a current snapshot has no rows.
    """
    found = read_metadata_folder(spark, folder)
    found.rejected.write.parquet(f"{new_run_dir(spark, 'metadata-folder')}/rejected")
    current = D.current_snapshots(found.documents)
    entries = M.file_entries(M.snapshot_manifests(current, found.manifest_lists), found.manifest_entries)
    return entries.select(
        "metadata_path", F.col("location"), "last_updated", "snapshot_id", "parent_id", "sequence_number",
        "manifest_path", "file_path", "status", "content", "entry_snapshot_id",
    ).distinct()


# Reference SQL (DuckDB dialect) over the input tables ``metadata_documents``,
# ``manifest_lists``, ``manifest_entries`` and ``table_descriptions``. Tests
# compare each job with its statement; keep both in step.

# Newest parsable document per table, by last-updated-ms and then path.
_NEWEST = """docs AS (
    SELECT table_name, metadata_path, document,
           CAST(json_extract_string(document, '$."last-updated-ms"') AS BIGINT) AS updated_ms,
           CAST(json_extract_string(document, '$."current-snapshot-id"') AS BIGINT) AS snapshot_id
    FROM metadata_documents WHERE json_valid(document)),
newest AS (
    SELECT * FROM docs
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY updated_ms DESC, metadata_path DESC) = 1)"""

NEWEST_DOCUMENTS_SQL = f"""WITH {_NEWEST}
SELECT table_name, metadata_path, make_timestamp(updated_ms * 1000) AS last_updated,
       CASE WHEN snapshot_id = -1 THEN NULL ELSE snapshot_id END AS current_snapshot_id
FROM newest"""

CURRENT_LIVE_FILES_SQL = f"""WITH {_NEWEST},
current_lists AS (
    SELECT n.table_name, json_extract_string(s.value, '$."manifest-list"') AS manifest_list
    FROM newest n, json_each(n.document, '$.snapshots') s
    WHERE CAST(json_extract_string(s.value, '$."snapshot-id"') AS BIGINT) = n.snapshot_id),
lists AS (SELECT DISTINCT manifest_list_path, manifest_path, added_snapshot_id FROM manifest_lists),
entries AS (
    SELECT c.table_name, e.data_file AS f, coalesce(e.snapshot_id, l.added_snapshot_id) AS entry_snapshot_id
    FROM current_lists c
    JOIN lists l ON l.manifest_list_path = c.manifest_list
    JOIN manifest_entries e ON e.manifest_path = l.manifest_path
    WHERE e.status IN (0, 1))
-- a file listed live by several manifests is one file; disagreeing fields take their greatest value
SELECT table_name, f.file_path AS file_path, max(f.content) AS content, max(f.file_format) AS file_format,
       max(f.partition.event_date) AS event_date, max(f.record_count) AS record_count,
       max(f.file_size_in_bytes) AS file_size_in_bytes, max(entry_snapshot_id) AS added_snapshot_id
FROM entries GROUP BY table_name, f.file_path"""

SNAPSHOT_MANIFESTS_SQL = f"""WITH {_NEWEST},
snaps AS (
    SELECT n.table_name, CAST(json_extract_string(s.value, '$."snapshot-id"') AS BIGINT) AS snapshot_id,
           json_extract_string(s.value, '$."manifest-list"') AS manifest_list
    FROM newest n, json_each(n.document, '$.snapshots') s),
lists AS (SELECT DISTINCT * FROM manifest_lists)
SELECT s.table_name, s.snapshot_id, l.manifest_path, l.content, l.added_snapshot_id, l.sequence_number,
       l.manifest_length
FROM snaps s JOIN lists l ON l.manifest_list_path = s.manifest_list"""
