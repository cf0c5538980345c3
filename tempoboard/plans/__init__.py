"""Batch jobs. Each takes a SparkSession and a data source, and returns a DataFrame.

``data_dir`` is a directory of Parquet tables, a JDBC URL or an open ``GameTables`` instance. Jobs
that write output take ``out_dir``, and time-dependent jobs take ``as_of`` in epoch seconds.
The ``sql`` directory has a plain DuckDB reference query for each exact result, used by the tests.
"""
