"""Complete jobs over a folder of tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (one ``<name>.parquet`` per table) and
returns a lazy result; jobs that keep tables (the hourly table, the
compacted weight store) write them under the session's checkpoint folder.
"""
