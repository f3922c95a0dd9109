"""Table metadata documents: headers, latest state, snapshots, logs and lineage.

Every function here works row by row on parsed documents, or with one hash
aggregate keyed by table. A table's snapshots, snapshot log and metadata log
all live inside one document, so walks over a table's history (parent chains,
ancestry) are array expressions evaluated inside that document's row: no
shuffle, no self-join loop, and the work per row is bounded by the size of
the document itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakediff.sources.metadata import parsed_ok

# Properties the header reports, with their output column names.
HEADER_PROPERTIES = [
    ("bucketing_version", "bucketing_version"),
    ("serialization.format", "serialization_format"),
    ("storage_handler", "storage_handler"),
    ("write.update.mode", "write_update_mode"),
    ("write.delete.mode", "write_delete_mode"),
    ("write.merge.mode", "write_merge_mode"),
    ("write.parquet.compression-codec", "write_parquet_compression_codec"),
]

# Summary counters decoded into typed columns.
SUMMARY_COUNTERS = [
    "added-data-files",
    "added-delete-files",
    "added-files-size",
    "added-position-delete-files",
    "added-position-deletes",
    "added-records",
    "changed-partition-count",
    "total-data-files",
    "total-delete-files",
    "total-equality-deletes",
    "total-files-size",
    "total-position-deletes",
    "total-records",
]

ROW_LEVEL_MODES = ("copy-on-write", "merge-on-read")


def current_snapshot_id(doc: str = "doc") -> Column:
    """``current-snapshot-id``, NULL for -1 (a table without snapshots) or when absent."""
    c = F.col(f"{doc}.`current-snapshot-id`")
    return F.when(c != -1, c)


def millis_ts(c: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp (millisecond precision)."""
    return F.timestamp_millis(c)


def summary_long(summary: Column, key: str) -> Column:
    """A summary entry as a 64-bit integer; NULL when missing or not a whole number."""
    return F.try_element_at(summary, F.lit(key)).try_cast("long")


def documents_ok(parsed: DataFrame) -> DataFrame:
    """The documents that parsed."""
    return parsed.filter(parsed_ok())


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Documents that are not valid JSON objects, with their raw text."""
    return parsed.filter(~parsed_ok()).select("metadata_path", "table_name", "written_at", "document")


def header(parsed: DataFrame) -> DataFrame:
    """One row per document: file, table, current snapshot, update time, location,
    snapshot count and the seven reported properties (NULL when missing)."""
    props = F.col("doc.properties")
    return documents_ok(parsed).select(
        "metadata_path",
        "table_name",
        current_snapshot_id().alias("current_snapshot_id"),
        millis_ts(F.col("doc.`last-updated-ms`")).alias("last_updated"),
        F.col("doc.location").alias("location"),
        F.when(F.col("doc.snapshots").isNull(), 0).otherwise(F.size(F.col("doc.snapshots"))).cast("int").alias("snapshot_count"),
        *[F.try_element_at(props, F.lit(k)).alias(name) for k, name in HEADER_PROPERTIES],
    )


def latest_documents(parsed: DataFrame) -> DataFrame:
    """Per table the newest document: greatest ``last-updated-ms``, then greatest path.

    One hash aggregate by table; ``max_by`` keeps a single candidate per table
    in every map task, so only (tables x tasks) parsed documents are shuffled.
    Columns: ``table_name``, ``metadata_path``, ``doc``.
    """
    order = F.struct(F.col("doc.`last-updated-ms`"), F.col("metadata_path"))
    best = documents_ok(parsed).groupBy("table_name").agg(
        F.max_by(F.struct("metadata_path", "doc"), order).alias("_best")
    )
    return best.select("table_name", "_best.metadata_path", "_best.doc")


def newest_summary(parsed: DataFrame) -> DataFrame:
    """``(table_name, metadata_path, last_updated, current_snapshot_id)`` of each table's newest document.
    Documents are cut down to these columns before the newest is chosen, so none is shuffled."""
    narrow = F.struct(F.col("doc.`last-updated-ms`").alias("updated_ms"), "metadata_path", current_snapshot_id().alias("current_snapshot_id"))
    newest = documents_ok(parsed).select("table_name", narrow.alias("newest")).groupBy("table_name").agg(F.max("newest").alias("newest"))
    return newest.select("table_name", "newest.metadata_path", millis_ts(F.col("newest.updated_ms")).alias("last_updated"), "newest.current_snapshot_id")


def snapshots(docs: DataFrame) -> DataFrame:
    """One row per snapshot element of each document, with the document's columns.

    Columns: ``table_name``, ``metadata_path``, ``snapshot_id``, ``parent_id``,
    ``sequence_number``, ``timestamp_ms``, ``committed_at``, ``operation``,
    ``manifest_list``, ``summary``, ``is_current``, ``doc_updated_ms``.
    """
    s = docs.select(
        "table_name",
        "metadata_path",
        current_snapshot_id().alias("_current"),
        F.col("doc.`last-updated-ms`").alias("doc_updated_ms"),
        F.explode(F.col("doc.snapshots")).alias("s"),
    )
    return s.select(
        "table_name",
        "metadata_path",
        F.col("s.`snapshot-id`").alias("snapshot_id"),
        F.col("s.`parent-snapshot-id`").alias("parent_id"),
        F.col("s.`sequence-number`").alias("sequence_number"),
        F.col("s.`timestamp-ms`").alias("timestamp_ms"),
        millis_ts(F.col("s.`timestamp-ms`")).alias("committed_at"),
        F.try_element_at(F.col("s.summary"), F.lit("operation")).alias("operation"),
        F.col("s.`manifest-list`").alias("manifest_list"),
        F.col("s.summary").alias("summary"),
        F.coalesce(F.col("s.`snapshot-id`") == F.col("_current"), F.lit(False)).alias("is_current"),
        "doc_updated_ms",
    )


def current_snapshots(parsed: DataFrame) -> DataFrame:
    """The current snapshot of each table's newest document, with that document's path,
    location and update time.

    Each document is cut down to these few columns before the newest is chosen, so
    whole documents are never shuffled. Tables without a current snapshot are left out.
    """
    current = F.get(F.filter(F.col("doc.snapshots"), lambda s: s["snapshot-id"] == current_snapshot_id()), F.lit(0))
    narrow = documents_ok(parsed).select("table_name", F.struct(
        F.col("doc.`last-updated-ms`").alias("updated_ms"), "metadata_path", F.col("doc.location").alias("location"),
        current["snapshot-id"].alias("snapshot_id"), current["parent-snapshot-id"].alias("parent_id"),
        current["sequence-number"].alias("sequence_number"), current["manifest-list"].alias("manifest_list"),
    ).alias("newest"))
    newest = narrow.groupBy("table_name").agg(F.max("newest").alias("newest")).select("table_name", "newest.*")
    return newest.where("snapshot_id is not null").withColumn("last_updated", millis_ts(F.col("updated_ms"))).drop("updated_ms")


def table_snapshots(latest: DataFrame) -> DataFrame:
    """The contract view of :func:`snapshots` over latest documents."""
    return snapshots(latest).select(
        "table_name", "snapshot_id", "parent_id", "sequence_number", "committed_at",
        "operation", "manifest_list", "summary", "is_current",
    )


def snapshot_counters(snaps: DataFrame) -> DataFrame:
    """Typed summary counters per snapshot (``added_data_files`` … ``total_records``)."""
    return snaps.select(
        "table_name",
        "snapshot_id",
        "operation",
        *[summary_long(F.col("summary"), k).alias(k.replace("-", "_")) for k in SUMMARY_COUNTERS],
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time, also where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parents(doc: str) -> Column:
    """A document's snapshots as parallel arrays: each snapshot's ``ids``, ``parents`` and ``numbers`` share a place."""
    snaps = F.coalesce(F.col(f"{doc}.snapshots"), F.array())
    field = lambda name: F.transform(snaps, lambda s: s[name])
    return F.struct(field("snapshot-id").alias("ids"), field("parent-snapshot-id").alias("parents"), field("sequence-number").alias("numbers"))


def _place(of: Column, snapshot_id: Column) -> Column:
    """Where a snapshot stands in :func:`_parents`, from 0; -1 if it isn't listed."""
    return (F.array_position(of["ids"], snapshot_id) - 1).cast("int")


def ancestry(doc: str = "doc") -> Column:
    """Array of ``struct(snapshot_id, depth, sequence_number)`` from the current snapshot back through
    listed parents, evaluated inside the document row.

    The walk takes one step for each listed snapshot at most, so a cycle in damaged metadata
    cannot loop; what it passes a second time is cut off.
    """
    empty = F.array().cast("array<struct<snapshot_id:bigint,depth:int,sequence_number:bigint>>")

    def step(acc: Column, i: Column) -> Column:
        known, at, path = acc["known"], acc["at"], acc["path"]
        here = F.struct(F.get(known["ids"], at).alias("snapshot_id"), F.size(path).alias("depth"), F.get(known["numbers"], at).alias("sequence_number"))
        return F.struct(
            known.alias("known"),
            F.when(at >= 0, _place(known, F.get(known["parents"], at))).alias("at"),
            F.when(at >= 0, F.concat(path, F.array(here))).otherwise(path).alias("path"),
        )

    def walked(known: Column) -> Column:
        start = F.struct(known.alias("known"), _place(known, current_snapshot_id(doc)).alias("at"), empty.alias("path"))
        return F.aggregate(known["ids"], start, step, lambda acc: acc["path"])

    return _once(_once(_parents(doc), walked), lambda path: F.slice(path, 1, F.size(F.array_distinct(F.transform(path, lambda p: p["snapshot_id"])))))


def snapshot_lineage(latest: DataFrame) -> DataFrame:
    """``(table_name, snapshot_id, depth, sequence_number)`` from current back to the oldest listed ancestor."""
    return latest.select("table_name", F.explode(ancestry()).alias("a")).select(
        "table_name", "a.snapshot_id", "a.depth", "a.sequence_number"
    )


def _ancestor_ids() -> Column:
    return F.transform(ancestry(), lambda a: a["snapshot_id"])


def orphaned_snapshots(latest: DataFrame) -> DataFrame:
    """Listed snapshots off the current line of ancestry (rolled back or abandoned)."""
    off_line = _once(_ancestor_ids(), lambda line: F.filter(F.col("doc.snapshots"), lambda s: ~F.array_contains(line, s["snapshot-id"])))
    return latest.select("table_name", F.explode(off_line).alias("s")).select(
        "table_name",
        F.col("s.`snapshot-id`").alias("snapshot_id"),
        millis_ts(F.col("s.`timestamp-ms`")).alias("committed_at"),
        F.try_element_at(F.col("s.summary"), F.lit("operation")).alias("operation"),
    )


def table_history(latest: DataFrame) -> DataFrame:
    """One row per snapshot-log element: when it became current, its parent, and
    whether it is on the current line of ancestry."""

    # Finished inside the document's row, so that no exploded row carries the document.
    def entries(known: Column) -> Column:
        return F.transform(
            F.col("doc.`snapshot-log`"),
            lambda e: F.struct(
                millis_ts(e["timestamp-ms"]).alias("made_current_at"),
                e["snapshot-id"].alias("snapshot_id"),
                F.get(known["listed"]["parents"], _place(known["listed"], e["snapshot-id"])).alias("parent_id"),
                F.coalesce(F.array_contains(known["line"], e["snapshot-id"]), F.lit(False)).alias("is_current_ancestor"),
            ),
        )

    log = _once(F.struct(_parents("doc").alias("listed"), _ancestor_ids().alias("line")), entries)
    return latest.select("table_name", F.inline(log))


def snapshot_as_of(latest: DataFrame, instant: str) -> DataFrame:
    """Per table the snapshot-log element current at ``instant`` (UTC, ``yyyy-MM-dd HH:mm:ss``).

    The greatest ``timestamp-ms`` not after the instant wins; equal times go to
    the element later in the log. Evaluated inside each document row.
    """
    t_ms = F.unix_millis(F.to_timestamp(F.lit(f"{instant}+00:00")))
    log = latest.select(
        "table_name", t_ms.alias("_t"), F.posexplode(F.col("doc.`snapshot-log`")).alias("pos", "l")
    )
    cand = log.filter(F.col("l.`timestamp-ms`") <= F.col("_t"))
    best = cand.groupBy("table_name").agg(
        F.max_by(F.struct(F.col("l.`snapshot-id`").alias("sid"), F.col("l.`timestamp-ms`").alias("ms")),
                 F.struct(F.col("l.`timestamp-ms`"), F.col("pos"))).alias("b"),
        F.first("_t").alias("_t"),
    )
    return best.select(
        "table_name",
        F.timestamp_millis(F.col("_t")).alias("as_of"),
        F.col("b.sid").alias("snapshot_id"),
        millis_ts(F.col("b.ms")).alias("made_current_at"),
    )


def day_end_snapshots(latest: DataFrame) -> DataFrame:
    """``(table_name, day, snapshot_id)``: the snapshot current at the end of every UTC day, from
    the first element of a table's snapshot log to the document's last update.

    The greatest ``timestamp-ms`` of a day wins; equal times go to the element later in the log.
    """
    day = lambda ms: F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int"))
    log = latest.select("table_name", day(F.col("doc.`last-updated-ms`")).alias("last_day"), F.posexplode(F.col("doc.`snapshot-log`")).alias("pos", "l"))
    log = log.select("table_name", "last_day", "pos", F.col("l.`timestamp-ms`").alias("ms"), F.col("l.`snapshot-id`").alias("snapshot_id"))
    ends = log.withColumn("day", day(F.col("ms"))).where("day <= last_day").groupBy("table_name", "last_day", "day").agg(F.max_by("snapshot_id", F.struct("ms", "pos")).alias("snapshot_id"))
    following = F.lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("last_day"))
    return ends.withColumn("until", until).select("table_name", F.explode(F.sequence("day", "until")).alias("day"), "snapshot_id")


def metadata_log(parsed: DataFrame) -> DataFrame:
    """``(metadata_path, position, logged_at, metadata_file)`` for every document's log."""
    return documents_ok(parsed).select(
        "metadata_path", "table_name", F.posexplode(F.col("doc.`metadata-log`")).alias("position", "l")
    ).select(
        "metadata_path",
        "table_name",
        F.col("position").cast("int").alias("position"),
        millis_ts(F.col("l.`timestamp-ms`")).alias("logged_at"),
        F.col("l.`metadata-file`").alias("metadata_file"),
    )


def missing_logged_metadata(parsed: DataFrame) -> DataFrame:
    """Logged earlier metadata files that are not among the stored documents."""
    log = metadata_log(parsed)
    stored = parsed.select(F.col("metadata_path").alias("metadata_file"))
    return (
        log.join(stored, "metadata_file", "left_anti")
        .groupBy("table_name", "metadata_file")
        .agg(F.max("logged_at").alias("last_logged_at"))
    )


def write_mode_audit(latest: DataFrame) -> DataFrame:
    """Tables whose row-level write modes are unknown or disagree."""
    props = F.col("doc.properties")
    modes = latest.select(
        "table_name",
        F.try_element_at(props, F.lit("write.update.mode")).alias("update_mode"),
        F.try_element_at(props, F.lit("write.delete.mode")).alias("delete_mode"),
        F.try_element_at(props, F.lit("write.merge.mode")).alias("merge_mode"),
    )
    cols = [F.col("update_mode"), F.col("delete_mode"), F.col("merge_mode")]
    unknown = F.lit(False)
    for c in cols:
        unknown = unknown | c.isNull() | ~c.isin(*ROW_LEVEL_MODES)
    mixed = (cols[0] != cols[1]) | (cols[1] != cols[2])
    problem = F.when(unknown, F.lit("unknown_mode")).when(mixed, F.lit("mixed_modes"))
    return modes.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def commit_cadence(latest: DataFrame) -> DataFrame:
    """Per table: snapshot and operation counts, first and last commit, mean gap in hours."""
    snaps = snapshots(latest)
    op = F.col("operation")
    per = snaps.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(op == "append").alias("appends"),
        F.count_if(op == "overwrite").alias("overwrites"),
        F.count_if(op == "delete").alias("deletes"),
        F.count_if(op == "replace").alias("replaces"),
        F.min("timestamp_ms").alias("_first"),
        F.max("timestamp_ms").alias("_last"),
    )
    tables = latest.select("table_name")
    j = tables.join(per, "table_name", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    n = F.coalesce(F.col("snapshots"), F.lit(0))
    return j.select(
        "table_name", z("snapshots"), z("appends"), z("overwrites"), z("deletes"), z("replaces"),
        millis_ts(F.col("_first")).alias("first_commit"),
        millis_ts(F.col("_last")).alias("last_commit"),
        F.when(n >= 2, (F.col("_last") - F.col("_first")) / F.lit(3_600_000.0) / (n - 1)).alias("mean_gap_hours"),
    )


def expiry_plan(latest: DataFrame, retain_days: int = 5) -> DataFrame:
    """Per listed snapshot: age against the document's update time and whether expiry removes it."""
    snaps = snapshots(latest)
    cutoff = F.col("doc_updated_ms") - F.lit(retain_days * 86_400_000)
    keep = F.col("is_current") | (F.col("timestamp_ms") >= cutoff)
    return snaps.select(
        "table_name",
        "snapshot_id",
        "committed_at",
        ((F.col("doc_updated_ms") - F.col("timestamp_ms")) / F.lit(86_400_000.0)).alias("age_days"),
        "is_current",
        (~keep).alias("expires"),
        "manifest_list",
    )


def daily_commit_activity(latest: DataFrame) -> DataFrame:
    """Commits per UTC day and operation with the files, records and bytes they added."""
    snaps = snapshots(latest)
    day = F.date_from_unix_date(F.floor(F.col("timestamp_ms") / F.lit(86_400_000)).cast("int"))

    def added(k):
        return F.sum(F.coalesce(summary_long(F.col("summary"), k), F.lit(0))).cast("long")

    return snaps.groupBy(day.alias("commit_date"), "operation").agg(
        F.count(F.lit(1)).alias("commits"),
        added("added-data-files").alias("added_data_files"),
        added("added-records").alias("added_records"),
        added("added-files-size").alias("added_files_size"),
    )


# ---------------------------------------------------------------- catalog descriptions


def describe_properties(desc: DataFrame) -> DataFrame:
    """One row per table: ``location``, ``current_snapshot_id`` and ``properties``,
    with rows found by name (``Location``, ``Table Properties``), never by position."""
    per = desc.groupBy("table_name").agg(
        F.max(F.when(F.col("col_name") == "Location", F.col("data_type"))).alias("location"),
        F.max(F.when(F.col("col_name") == "Table Properties", F.col("data_type"))).alias("_props"),
    )
    inner = F.regexp_extract(F.col("_props"), r"^\[(.*)\]$", 1)
    items = F.filter(F.split(inner, r",(?! )"), lambda i: i != "")
    entries = F.transform(
        items,
        lambda i: F.struct(
            F.substring_index(i, "=", 1).alias("key"),
            F.regexp_extract(i, r"^[^=]*=(.*)$", 1).alias("value"),
        ),
    )
    props = F.when(F.col("_props").isNotNull(), F.map_from_entries(entries))
    out = per.select("table_name", "location", props.alias("properties"))
    sid = F.try_element_at(F.col("properties"), F.lit("current-snapshot-id"))
    return out.select(
        "table_name",
        "location",
        F.when(sid != "none", sid.try_cast("long")).alias("current_snapshot_id"),
        "properties",
    )
