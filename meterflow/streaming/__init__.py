"""Streaming jobs: functions of ``(spark, data_dir)`` that incrementally process files added to a table.

Each job processes the available files and returns its output table. When called again with the same
``output_dir``, it resumes from its checkpoint.
"""
