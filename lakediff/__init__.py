"""lakediff: keep large partitioned tables in step with periodic full extracts,
and inspect table-format metadata, with Spark DataFrame operations.

Two families of jobs:

* patient snapshot sync (``lakediff.operators.ingest``, ``diff``, ``merge``,
  ``timeline``, ``sequence``, ``audit``, ``history``): ingest full extracts,
  label every key inserted / updated / deleted, merge the change set into a
  date-partitioned target and audit keys;
* warehouse metadata inspection (``lakediff.operators.documents``,
  ``snapshots``, ``manifests``, ``storage``): parse table metadata documents,
  walk snapshot -> manifest list -> manifest entries and report on files.

``lakediff.plans`` wires the operators into complete jobs over a folder of
input tables; ``lakediff.streaming`` holds the Structured Streaming variants.
"""

__version__ = "0.1.0"
