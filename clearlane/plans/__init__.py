"""Batch jobs and reports.

Functions named ``run_...`` are jobs, which take explicit inputs and output locations. Functions
with the signature ``(spark, data_dir)`` are queries, which read the standard tables in a data
directory and return a DataFrame, writing any intermediate output to a scratch directory.
"""
