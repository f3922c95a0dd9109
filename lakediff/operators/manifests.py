"""Walk snapshots to manifest lists to manifest entries, and report on files.

The walk is two equi-joins over whole tables: snapshots join manifest-list
rows on the list path, and those join manifest entries on the manifest path.
Each side is read in a single scan, whatever the number of manifests, and
Spark picks the join strategy from measured sizes at run time (adaptive
execution converts a join to a broadcast only when a side is measured small).

Manifests are shared between many snapshots, so an entry appears once per
snapshot whose list names its manifest; reports that want files rather than
entries aggregate by ``(table, snapshot, file_path)`` with partial aggregation
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakediff.operators.documents import summary_long

STATUS_NAMES = ["EXISTING", "ADDED", "DELETED"]
CONTENT_NAMES = ["DATA", "POSITION DELETES", "EQUALITY DELETES"]
SMALL_FILE_BYTES = 8 * 1024 * 1024


def decode(code: Column, names: list[str]) -> Column:
    """Code ``i`` to ``names[i]``; any other code (or NULL) to NULL."""
    out = None
    for i, n in enumerate(names):
        out = F.when(code == i, F.lit(n)) if out is None else out.when(code == i, F.lit(n))
    return out


def decode_status(code: Column) -> Column:
    """Entry status: 0 ``EXISTING``, 1 ``ADDED``, 2 ``DELETED``."""
    return decode(code, STATUS_NAMES)


def decode_content(code: Column) -> Column:
    """File content: 0 ``DATA``, 1 ``POSITION DELETES``, 2 ``EQUALITY DELETES``."""
    return decode(code, CONTENT_NAMES)


def snapshot_manifests(snaps: DataFrame, lists: DataFrame) -> DataFrame:
    """Manifests each snapshot's manifest list names (exact path match).

    Columns: the snapshot columns passed in (at least ``table_name``,
    ``snapshot_id``, ``manifest_list``) plus ``manifest_path``, ``content``,
    ``added_snapshot_id``, ``sequence_number`` (as ``manifest_sequence_number``)
    and ``manifest_length``.
    """
    m = lists.select(
        F.col("manifest_list_path").alias("manifest_list"),
        "manifest_path",
        "content",
        "added_snapshot_id",
        F.col("sequence_number").alias("manifest_sequence_number"),
        "manifest_length",
    )
    return snaps.join(m, "manifest_list")


def file_entries(snap_manifests: DataFrame, entries: DataFrame) -> DataFrame:
    """Every entry of every manifest of every snapshot, with inherited ids decoded.

    ``entry_snapshot_id`` falls back to the manifest's ``added_snapshot_id`` and
    ``data_sequence_number`` to its sequence number. Keeps ``status_code`` and
    ``content_code`` beside the decoded names, plus ``file_format`` and
    ``event_date``.
    """
    e = entries.select(
        "manifest_path",
        F.col("status").alias("status_code"),
        F.col("snapshot_id").alias("_entry_sid"),
        F.col("sequence_number").alias("_entry_seq"),
        F.col("data_file.file_path").alias("file_path"),
        F.col("data_file.content").alias("content_code"),
        F.col("data_file.file_format").alias("file_format"),
        F.col("data_file.partition.event_date").alias("event_date"),
        F.col("data_file.record_count").alias("record_count"),
        F.col("data_file.file_size_in_bytes").alias("file_size_in_bytes"),
    )
    j = snap_manifests.join(e, "manifest_path")
    return j.withColumns(
        {
            "status": decode_status(F.col("status_code")),
            "content": decode_content(F.col("content_code")),
            "entry_snapshot_id": F.coalesce(F.col("_entry_sid"), F.col("added_snapshot_id")),
            "data_sequence_number": F.coalesce(F.col("_entry_seq"), F.col("manifest_sequence_number")),
        }
    ).drop("_entry_sid", "_entry_seq")


def live(entries: DataFrame) -> DataFrame:
    """Entries with status EXISTING or ADDED."""
    return entries.filter(F.col("status_code").isin(0, 1))


def live_files(entries: DataFrame, group: list[str], more: tuple[str, ...] = ()) -> DataFrame:
    """Live files per ``group`` + ``file_path``: one row per file even when several
    manifests list it; where entries disagree, the greatest value of each field.
    ``more`` names further columns of the entries to keep."""
    return live(entries).groupBy(*group, "file_path").agg(
        F.max("content_code").alias("content"),
        F.max("file_format").alias("file_format"),
        F.max("event_date").alias("event_date"),
        F.max("record_count").alias("record_count"),
        F.max("file_size_in_bytes").alias("file_size_in_bytes"),
        F.max("entry_snapshot_id").alias("added_snapshot_id"),
        *[F.max(c).alias(c) for c in more],
    )


def storage_totals(files: DataFrame, group: list[str]) -> DataFrame:
    """Data and delete files, records, deletes and bytes per ``group`` from live files."""
    c = F.col("content")
    rc = F.coalesce(F.col("record_count"), F.lit(0))
    return files.groupBy(*group).agg(
        F.count_if(c == 0).alias("data_files"),
        F.count_if(c.isin(1, 2)).alias("delete_files"),
        F.sum(F.when(c == 0, rc).otherwise(0)).cast("long").alias("records"),
        F.sum(F.when(c == 1, rc).otherwise(0)).cast("long").alias("position_deletes"),
        F.sum(F.when(c == 2, rc).otherwise(0)).cast("long").alias("equality_deletes"),
        F.sum(F.coalesce(F.col("file_size_in_bytes"), F.lit(0))).cast("long").alias("total_bytes"),
    )


def storage_summary(current: DataFrame, files: DataFrame) -> DataFrame:
    """Per table with a current snapshot, its live storage totals (zeros when empty)."""
    totals = storage_totals(files, ["table_name"])
    j = current.select("table_name", "snapshot_id").join(totals, "table_name", "left")
    cols = ["data_files", "delete_files", "records", "position_deletes", "equality_deletes", "total_bytes"]
    return j.select("table_name", "snapshot_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


# Summary counter -> computed column of :func:`storage_totals`.
COUNTER_CHECKS = [
    ("total-data-files", "data_files"),
    ("total-delete-files", "delete_files"),
    ("total-records", "records"),
    ("total-position-deletes", "position_deletes"),
    ("total-equality-deletes", "equality_deletes"),
    ("total-files-size", "total_bytes"),
]


def counter_check(snaps: DataFrame, files: DataFrame) -> DataFrame:
    """Each snapshot's reported totals against those computed from its live files."""
    totals = storage_totals(files, ["table_name", "snapshot_id"])
    j = snaps.select("table_name", "snapshot_id", "summary").join(totals, ["table_name", "snapshot_id"], "left")
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("counter"),
                summary_long(F.col("summary"), k).alias("reported"),
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias("computed"),
            )
            for k, c in COUNTER_CHECKS
        ]
    )
    x = j.select("table_name", "snapshot_id", F.inline(rows))
    return x.withColumn("matches", F.when(F.col("reported").isNotNull(), F.col("reported") == F.col("computed")))


def small_files(files: DataFrame, threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    """Partitions with at least one small live data file."""
    small = F.col("file_size_in_bytes") < threshold
    g = files.filter(F.col("content") == 0).groupBy("table_name", "event_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(small).alias("small_files"),
        F.sum(F.when(small, F.col("file_size_in_bytes")).otherwise(0)).cast("long").alias("small_bytes"),
    )
    return g.filter(F.col("small_files") > 0)


def partition_stats(files: DataFrame) -> DataFrame:
    """Live data files, records, bytes and file size range per table partition."""
    return files.filter(F.col("content") == 0).groupBy("table_name", "event_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("record_count").cast("long").alias("records"),
        F.sum("file_size_in_bytes").cast("long").alias("bytes"),
        F.min("file_size_in_bytes").alias("min_file_size"),
        F.max("file_size_in_bytes").alias("max_file_size"),
    )


def delete_pressure(summary: DataFrame) -> DataFrame:
    """Tables with live delete files and their delete-to-record ratio."""
    ratio = F.when(
        F.col("records") != 0, (F.col("position_deletes") + F.col("equality_deletes")) / F.col("records")
    )
    return summary.filter(F.col("delete_files") > 0).select(
        "table_name", "data_files", "delete_files", "records", "position_deletes", "equality_deletes",
        ratio.cast("double").alias("delete_ratio"),
    )


def deletes_per_data_file(files: DataFrame) -> DataFrame:
    """For each live data file, the delete files that readers apply to it and what these hold.

    A position delete file applies to the data files of its table and partition that are not
    newer, an equality delete file to those that are older. ``files`` are live files with their
    ``data_sequence_number``. Delete files are first added up by sequence number, and the sums
    run over the numbers of a partition, so no data file is paired with single delete files.
    """
    place, number = ["table_name", "event_date"], "data_sequence_number"
    position, equality = F.col("content") == 1, F.col("content") == 2
    records, size = F.coalesce("record_count", F.lit(0)), F.coalesce("file_size_in_bytes", F.lit(0))
    per_kind = {"files": F.lit(1), "records": records, "bytes": size}
    own = files.groupBy(*place, number).agg(
        *[F.sum(F.when(kind, value).otherwise(0)).alias(f"{name}_{what}") for name, kind in (("position", position), ("equality", equality)) for what, value in per_kind.items()]
    )
    later = Window.partitionBy(*place).orderBy(F.desc(number))
    reach = {"position": later.rangeBetween(Window.unboundedPreceding, 0), "equality": later.rangeBetween(Window.unboundedPreceding, -1)}
    total = lambda name, what: F.coalesce(F.sum(f"{name}_{what}").over(reach[name]), F.lit(0))
    sums = own.select(
        *[F.col(c).alias(f"_{c}") for c in (*place, number)],
        total("position", "files").alias("position_delete_files"),
        total("equality", "files").alias("equality_delete_files"),
        (total("position", "records") + total("equality", "records")).alias("delete_records"),
        (total("position", "bytes") + total("equality", "bytes")).alias("delete_bytes"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*place, number)]
    return files.filter(F.col("content") == 0).join(sums, same).select(
        "table_name", "file_path", "event_date", "record_count", "position_delete_files", "equality_delete_files", "delete_records", "delete_bytes"
    )


def daily_storage(days: DataFrame, snaps: DataFrame, files: DataFrame) -> DataFrame:
    """``days`` (table_name, day, snapshot_id) with the live files, records and bytes of each
    snapshot: 0 for one of ``snaps`` without ``files``, NULL for one that is no longer listed."""
    key = ["table_name", "snapshot_id"]
    totals = files.groupBy(*key).agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum(F.when(F.col("content") == 0, F.col("record_count"))).alias("live_records"),
        F.sum("file_size_in_bytes").alias("live_bytes"),
    )
    known = snaps.select(*key).distinct().join(totals, key, "left").fillna(0, ["live_files", "live_records", "live_bytes"])
    return days.join(known, key, "left").select("table_name", "day", "snapshot_id", "live_files", "live_records", "live_bytes")


def files_between(snaps: DataFrame, snap_manifests: DataFrame, entries: DataFrame) -> DataFrame:
    """Files each snapshot made live or retired compared with its listed parent.

    A commit rewrites few manifests and keeps the others, so the manifests of both snapshots are
    compared first, and only the entries of those on one side are looked at. A live file
    of one side counts if the other side doesn't have it, neither in a manifest of its own nor
    in one that both share; for that, the other manifests of just these files are looked up.
    """
    edge, at = ["table_name", "snapshot_id"], ["table_name", "snapshot_id", "file_path"]
    listed = snaps.select("table_name", F.col("snapshot_id").alias("parent_id"))
    edges = snaps.select(*edge, "parent_id").join(listed, ["table_name", "parent_id"], "left_semi")
    named = snap_manifests.select(*edge, "manifest_path")
    own = named.join(edges.select(*edge), edge, "left_semi").withColumn("mine", F.lit(True))
    parents = named.withColumnRenamed("snapshot_id", "parent_id").join(edges, ["table_name", "parent_id"]).select(*edge, "manifest_path", F.lit(False).alias("mine"))
    sides = own.unionByName(parents).groupBy(*edge, "manifest_path").agg(F.max("mine").alias("mine"), (F.max("mine") != F.min("mine")).alias("shared"))

    files = entries.filter(F.col("status").isin(0, 1)).select("manifest_path", F.col("data_file.file_path").alias("file_path"), F.col("data_file.content").alias("content"))
    found = sides.filter("not shared").join(files, "manifest_path").groupBy(*at).agg(
        F.max("mine").alias("mine"), F.min("mine").alias("only_mine"), F.max("content").alias("content")
    ).filter("mine = only_mine")
    elsewhere = found.select(*at).join(files.select("manifest_path", "file_path").distinct(), "file_path")
    kept = elsewhere.join(sides.filter("shared"), [*edge, "manifest_path"], "left_semi").select(*at)
    change = F.when(F.col("mine"), F.lit("added")).otherwise(F.lit("removed"))
    return found.join(kept, at, "left_anti").join(edges, edge).select(*edge, "parent_id", "file_path", change.alias("change"), "content")


def entry_counts(snaps: DataFrame, entries: DataFrame, snap_manifests: DataFrame) -> DataFrame:
    """Per snapshot: manifests listed, entries by status, distinct live files."""
    s = F.col("status_code")
    per = entries.groupBy("table_name", "snapshot_id").agg(
        F.count_if(s == 1).alias("added"),
        F.count_if(s == 0).alias("existing"),
        F.count_if(s == 2).alias("deleted"),
        F.count_distinct(F.when(s.isin(0, 1), F.col("file_path"))).alias("live_files"),
    )
    mans = snap_manifests.groupBy("table_name", "snapshot_id").agg(F.count_distinct("manifest_path").alias("manifests"))
    j = snaps.select("table_name", "snapshot_id").join(mans, ["table_name", "snapshot_id"], "left").join(
        per, ["table_name", "snapshot_id"], "left"
    )
    cols = ["manifests", "added", "existing", "deleted", "live_files"]
    return j.select("table_name", "snapshot_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def manifest_profile(entries: DataFrame) -> DataFrame:
    """Per manifest file: entries by status, delete entries, live records and bytes."""
    s, c = F.col("status"), F.col("data_file.content")
    is_live = s.isin(0, 1)
    return entries.groupBy("manifest_path").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(s == 1).alias("added"),
        F.count_if(s == 0).alias("existing"),
        F.count_if(s == 2).alias("deleted"),
        F.count_if(c.isin(1, 2)).alias("delete_entries"),
        F.sum(F.when(is_live & (c == 0), F.col("data_file.record_count")).otherwise(0)).cast("long").alias("live_records"),
        F.sum(F.when(is_live, F.col("data_file.file_size_in_bytes")).otherwise(0)).cast("long").alias("live_bytes"),
    )


def known_manifest_lists(parsed_docs: DataFrame) -> DataFrame:
    """Distinct ``manifest_list`` paths named by any snapshot of any document."""
    return (
        parsed_docs.select(F.explode(F.col("doc.snapshots.`manifest-list`")).alias("manifest_list_path"))
        .filter(F.col("manifest_list_path").isNotNull())
        .distinct()
    )


def unreferenced_lists(lists: DataFrame, known: DataFrame) -> DataFrame:
    """Manifest-list files no surviving document names, with their manifest count."""
    return (
        lists.join(known, "manifest_list_path", "left_anti")
        .groupBy("manifest_list_path")
        .agg(F.count(F.lit(1)).alias("manifests"))
    )


def expired_only_manifests(lists: DataFrame, known: DataFrame) -> DataFrame:
    """Manifests named by no known manifest list."""
    used = lists.join(known, "manifest_list_path", "left_semi").select("manifest_path").distinct()
    return (
        lists.join(used, "manifest_path", "left_anti")
        .groupBy("manifest_path")
        .agg(
            F.count_distinct("manifest_list_path").alias("lists"),
            F.max("added_snapshot_id").alias("added_snapshot_id"),
            F.max("manifest_length").alias("manifest_length"),
        )
    )


def leaked_files(lists: DataFrame, entries: DataFrame, known: DataFrame, locations: DataFrame) -> DataFrame:
    """Files that no manifest of a known manifest list has as live, with the table they lie under.

    ``locations`` has ``table_name`` and ``location``. Each file is looked up under all folders above it,
    so that tables are found by equality; the longest location wins, then the least name.
    """
    manifests = lists.join(known, "manifest_list_path", "left_semi").select("manifest_path").distinct()
    files = entries.select("manifest_path", "status", "data_file.*").filter(F.col("file_path").isNotNull())
    used = files.filter(F.col("status").isin(0, 1)).join(manifests, "manifest_path", "left_semi").select("file_path").distinct()
    leaked = files.join(used, "file_path", "left_anti").groupBy("file_path").agg(*[F.max(c).alias(c) for c in ("content", "record_count", "file_size_in_bytes")])
    parts = F.split("file_path", "/")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    homes = leaked.select("file_path", F.explode(above).alias("location")).join(locations, "location").groupBy("file_path").agg(
        F.min(F.struct((-F.length("location")).alias("shorter"), "table_name")).alias("home")
    )
    return leaked.join(homes, "file_path", "left").select("file_path", F.col("home.table_name").alias("table_name"), "content", "record_count", "file_size_in_bytes")


def manifest_reuse(lists: DataFrame, entries: DataFrame) -> DataFrame:
    """How many lists share each manifest, and how many entries it holds."""
    per = lists.groupBy("manifest_path").agg(
        F.count_distinct("manifest_list_path").alias("lists"),
        F.max("added_snapshot_id").alias("added_snapshot_id"),
        F.max("sequence_number").alias("sequence_number"),
    )
    counts = entries.groupBy("manifest_path").agg(F.count(F.lit(1)).alias("entries"))
    return per.join(counts, "manifest_path", "left").select(
        "manifest_path", "lists", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        "added_snapshot_id", "sequence_number",
    )


def manifest_reach(snap_manifests: DataFrame) -> DataFrame:
    """One row per table and manifest of listed snapshots carrying ``expires``: whether a kept
    snapshot names it (``kept``) and the ids of the ``expiring`` ones that do."""
    expires = F.col("expires")
    return snap_manifests.filter(expires.isNotNull()).groupBy("table_name", "manifest_path").agg(
        F.max(~expires).alias("kept"),
        F.collect_set(F.when(expires, F.col("snapshot_id"))).alias("expiring"),
        *[F.max(c).alias(c) for c in ("added_snapshot_id", "manifest_sequence_number")],
    )


def reclaimable(reached_entries: DataFrame) -> DataFrame:
    """Files reachable from expiring snapshots and from no kept snapshot of the table.

    ``reached_entries`` are file entries of the manifests of :func:`manifest_reach`. Snapshots share
    most manifests, so an entry is sent once with the ids of its snapshots, not once for each.
    """
    g = live(reached_entries).groupBy("table_name", "file_path").agg(
        F.max("kept").alias("_kept"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.when(~F.col("kept"), F.col("expiring")))))).cast("long").alias("expiring_snapshots"),
        *[F.max(c).alias(c) for c in ("content", "record_count", "file_size_in_bytes")],
    )
    return g.filter(~F.col("_kept") & (F.col("expiring_snapshots") > 0)).select(
        "table_name", "file_path", "content", "record_count", "file_size_in_bytes", "expiring_snapshots"
    )


def approx_size_quantiles(files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact live data file count and approximate p50 / p95 of file sizes per table."""
    g = files.filter(F.col("content") == 0).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx("file_size_in_bytes", [0.5, 0.95], accuracy).alias("q"),
    )
    return g.select("table_name", "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def storage_rollup(summary: DataFrame) -> DataFrame:
    """Storage per database (the part of ``table_name`` before its first dot)."""
    db = F.substring_index(F.col("table_name"), ".", 1)
    return summary.groupBy(db.alias("database")).agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("data_files").cast("long").alias("data_files"),
        F.sum("delete_files").cast("long").alias("delete_files"),
        F.sum("records").cast("long").alias("records"),
        F.sum("total_bytes").cast("long").alias("total_bytes"),
    )

