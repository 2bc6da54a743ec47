"""Batch jobs that write data. Each can be rerun after a failure without duplicating rows.

Functions that take ``(spark, data_dir)`` run a job on a dataset, write to a scratch directory and
return the output as read back from it.
"""
