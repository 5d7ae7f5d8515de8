"""End-to-end jobs and named queries.

A named query is a function ``(spark, tables_dir) -> DataFrame`` that reads
the stored tables of one folder and returns its result without side effects.
A job (``run_*``) takes ``as_of`` plus input and output locations, writes the
next versions of the tables it changes and returns run metrics.
"""
