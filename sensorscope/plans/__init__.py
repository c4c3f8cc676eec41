"""End-to-end jobs.  Each public job takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is the folder that holds the input tables as ``<name>.parquet``.
Jobs that store results write below :func:`sensorscope.context.output_root`.
"""
