"""Entry points for every job and report, each called as `query(spark, data_dir)` on a directory of Parquet tables.

A query that writes gets its own lake in the shared scratch directory and returns the resulting data;
the input directory is never modified. Each module has a matching `<module>_sql.py` with equivalent
DuckDB SQL, which the tests use as the reference.
"""
