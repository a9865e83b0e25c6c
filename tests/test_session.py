"""Tests for running concurrent jobs in one Spark session."""

import threading

import pytest

from clearlane.session import run_concurrently


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)
    observed_values = []

    def job():
        barrier.wait()
        observed_values.append(sc.getLocalProperty("purpose"))

    sc.setLocalProperty("purpose", "scoring")
    run_concurrently(spark, job, job)
    sc.setLocalProperty("purpose", None)
    assert observed_values == ["scoring", "scoring"]


def test_exception_propagates_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
