"""Jobs: each reads the extract tables of one folder and returns a DataFrame.

A job function takes ``(spark, data_dir)``.  Where a job's result can be
stated in SQL, the SQL sits beside it as a constant named for what it
computes; it runs in DuckDB over the same tables, registered as views under
their table names, and the tests compare the two.
"""
