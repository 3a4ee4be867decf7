"""Named queries over a directory of input tables. Each is a function of ``(spark, tables)``.

Queries that run a job with file output write to a new directory under ``spark.checkpoint.dir``.
To keep the output, call the job in :mod:`paceline.jobs` directly with your own output path.
"""
