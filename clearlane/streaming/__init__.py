"""Structured Streaming jobs.

Functions named ``start_...`` start a job on a streaming DataFrame and return the running query.
Functions that take ``(spark, data_dir)`` replay a stored table through one of these jobs and return
its output.
"""
