"""Each job with a SQL statement of its result matches that statement in DuckDB,
on the regular small tables and on the odd copy with NULLs and repeats."""

from __future__ import annotations

import pytest

from lakediff.plans import patients as P
from lakediff.plans import warehouse as W
from conftest import as_bag, duckdb_rows

PATIENT_TABLES = ["patient_seed", "patient_extracts"]

CASES = [
    (P.ingest_extracts, P.CLEAN_EXTRACTS_SQL, PATIENT_TABLES),
    (P.quarantined_extract_rows, P.QUARANTINED_ROWS_SQL, PATIENT_TABLES),
    (P.seed_target, P.SEED_STATE_SQL, PATIENT_TABLES),
    (P.row_checksums, P.LEGACY_DIGESTS_SQL, PATIENT_TABLES),
    (P.diff_first_extract, P.FIRST_EXTRACT_LABELS_SQL, PATIENT_TABLES),
    (P.sync_first_extract, P.FIRST_EXTRACT_STATE_SQL, PATIENT_TABLES),
    (P.duplicate_keys_per_extract, P.REPEATED_KEYS_SQL, PATIENT_TABLES),
    (P.extract_quality_profile, P.EXTRACT_PROFILE_SQL, PATIENT_TABLES),
    (P.demographics_per_extract, P.DEMOGRAPHICS_SQL, PATIENT_TABLES),
    (W.latest_documents, W.NEWEST_DOCUMENTS_SQL, ["metadata_documents"]),
    (W.table_live_files, W.CURRENT_LIVE_FILES_SQL, ["metadata_documents", "manifest_lists", "manifest_entries"]),
    (W.snapshot_manifests, W.SNAPSHOT_MANIFESTS_SQL, ["metadata_documents", "manifest_lists"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql, tables):
    tables_dir = f"{data_dir}/{folder}"
    got = as_bag(job(spark, tables_dir).collect())
    want = as_bag(duckdb_rows(tables_dir, tables, sql))
    assert sum(want.values()) > 0
    assert got == want, (sorted(got - want, key=str)[:5], sorted(want - got, key=str)[:5])
