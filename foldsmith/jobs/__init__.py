"""Built-in jobs that run on a workspace: a directory of the ``foldsmith.sources.tables`` tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data also
accept an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
