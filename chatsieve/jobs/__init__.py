"""Ready-to-run jobs over a folder of Parquet tables.

Every job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (``<name>.parquet`` each) and returns its
result lazily, except where it must write output first (mail dumps, merged
tables, streams), which it does under the session's checkpoint folder.
"""
