"""Named jobs over the sensor and text tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result; the reference SQL
beside a job states the same result for DuckDB, for tests.
"""
