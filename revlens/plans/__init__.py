"""Named queries over a folder of review tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily. Where a
result can be stated exactly in SQL, the module holds that SQL (DuckDB
dialect, tables registered as views under their names) as a constant named
after what it computes; the tests compare both.
"""
