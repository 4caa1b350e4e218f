"""The shop's batch jobs.

A job is a function ``job(spark, source, *, parameters...)`` that returns a DataFrame. ``source``
is a directory of Parquet tables or any other source supported by ``shopmirror.sources``. Jobs write
any tables under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that can be expressed in SQL have an equivalent ``<job>.sql`` next to their module.
"""
