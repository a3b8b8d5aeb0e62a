"""End-to-end jobs and the named queries over a folder of stored tables.

Each named query takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
take explicit input and output locations.
"""
