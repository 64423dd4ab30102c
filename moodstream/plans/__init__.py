"""Jobs: each reads the input tables from a tables folder and returns its result DataFrame.

A job is a function of (spark, tables_dir).  Where a job's result can be
stated in SQL, the SQL sits beside it as a constant ending in ``_SQL``,
written for DuckDB over the same tables; the tests compare the two.
"""
