"""End-to-end jobs and named queries over a folder of tables.

Every named query is a function of (spark, tables_dir) returning a DataFrame.
"""
