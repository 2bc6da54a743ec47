"""Read-only reports on the archive, loads, index and measured blocking.

Each report is a function of DataFrames, with a ``(spark, data_dir)`` wrapper that runs it on a
dataset. Rows are pre-aggregated, so windows and joins process groups rather than measurements.
"""
