"""Complete jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the input tables as ``<name>.parquet``, and returns the job's result as a
DataFrame. Jobs that materialise intermediate tables write them below the
shared folder named by ``spark.checkpoint.dir``.
"""
