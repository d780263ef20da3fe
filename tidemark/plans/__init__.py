"""End-to-end jobs.

Every job takes ``(spark, tables_dir, **parameters)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame. Reference SQL, where the
result can be stated in SQL, sits beside the job as a module constant named
``<JOB>_SQL``; it is written for DuckDB over views named like the tables.
"""
