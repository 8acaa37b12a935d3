"""The jobs, one function each.

Every module offers DataFrame-to-DataFrame functions that hold the logic, and
thin entry points of the form ``job(spark, tables_dir)`` that read the raw
logs from a folder of Parquet tables and return the job's result. Modules
also carry reference SQL (DuckDB dialect) for the results that SQL can state
exactly; the test suite compares the jobs with it.
"""
