"""Results must not change when tasks fail midway and are retried, for example after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from freightlens.operators.ranking import with_row_numbers
from freightlens.plans.intake.duplicates import suspected_duplicate_groups
from freightlens.plans.layers.clean import (
    conform_bookings,
    rebuild_silver,
    recorded_rule_counts,
)
from freightlens.plans.volume.customers import customer_concentration
from freightlens.sources.inputs import read_input
from tests.support import assert_matches_sql, column


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def raw(spark, odd_dir, settings, as_if_large):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    return fail_first_task_attempt(read_input(spark, odd_dir, "raw_bookings"))


def test_task_retries_do_not_duplicate_or_double_count_rows(raw, odd_dir, warehouse):
    assert_matches_sql(
        rebuild_silver(raw, warehouse).read(), odd_dir, "conform_bookings"
    )
    assert_matches_sql(recorded_rule_counts(warehouse), odd_dir, "expectation_report")


@pytest.mark.parametrize("job", [customer_concentration, suspected_duplicate_groups])
def test_jobs_with_staged_results_match_reference_sql_after_task_retries(
    raw, odd_dir, job
):
    assert_matches_sql(
        fail_first_task_attempt(job(conform_bookings(raw))), odd_dir, job.__name__
    )


def test_row_numbers_stay_contiguous_after_task_retries(spark, as_if_large):
    ranked_df = fail_first_task_attempt(
        with_row_numbers(
            fail_first_task_attempt(spark.range(5_000, numPartitions=3)), [F.desc("id")]
        )
    )
    assert column(ranked_df, "place", order_by="id") == list(range(5_000, 0, -1))
