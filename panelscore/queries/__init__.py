"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a season's directory, with one Parquet table ``<name>.parquet`` for each input that
the query reads. Queries that write results also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
