"""Batch jobs: functions of ``(spark, data_dir)`` that train models or write tables and files.

Jobs that write output take ``output_dir`` and put each output in a named subfolder. It defaults to
a new folder under ``spark.checkpoint.dir``.
"""
