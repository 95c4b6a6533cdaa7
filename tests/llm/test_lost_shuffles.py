"""Tests that results are unchanged when Spark recomputes lost shuffle output, as it does after executor loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from lurescan.llm import queries
from tests.support import collect_sorted_rows


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss within the block by unregistering all shuffle output whenever a new active job is detected."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()

    def inject_shuffle_loss():
        seen_job_ids = set()
        while not stop_event.wait(0.01):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                seen_job_ids |= new_job_ids
        return len(seen_job_ids)

    with ThreadPoolExecutor(1) as pool:
        job_count_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert job_count_future.result() > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.quality_scores,
        queries.language_model_scores,
        queries.benchmark_contamination,
        queries.simhash_groups,
        queries.repeated_word_windows,
        queries.quality_verdicts,
        queries.repeated_byte_strings,
    ],
)
def test_query_recovers_from_shuffle_loss(spark, small_dir, query):
    with losing_shuffle_output(spark):
        actual = collect_sorted_rows(query(spark, small_dir))
    baseline = collect_sorted_rows(query(spark, small_dir))
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in baseline
    ]
    assert actual and actual == expected
