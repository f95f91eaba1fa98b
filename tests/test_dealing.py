"""Tests that task count scales with data size for operations that buffer rows in memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

from lakeward.operators.dealing import TASK_BYTES_KEY
from lakeward.operators.row_numbers import BLOCK_BYTES_KEY
from lakeward.operators.totals import count_distinct_ids
from lakeward.sinks.upload import upload_lines
from tests.helpers import assert_rows_equal, items_mapping, items_path


def max_stage_task_count(spark, action: Callable[[], object]) -> int:
    """Run an action and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_upload_sort_parallelism_scales_with_input_size(spark, zones, setting):
    setting(BLOCK_BYTES_KEY, 10_000)
    setting(TASK_BYTES_KEY, 10_000)
    num_blocks = 2 * max(spark.sparkContext.defaultParallelism, 8)
    lines_df = spark.range(10 * num_blocks).selectExpr(
        "'a.csv' AS file_name", "id * 1000 AS byte_offset", "lpad(id, 999, '0') AS line"
    )
    raw = items_mapping(zones).raw

    assert (
        max_stage_task_count(
            spark, lambda: upload_lines(lines_df, raw, {"year": 2021, "month": 3})
        )
        >= num_blocks
    )

    uploaded_lines = Path(zones.raw_root, items_path(3)).read_text().splitlines()
    assert uploaded_lines == [f"{number:0999d}" for number in range(10 * num_blocks)]


def test_distinct_count_is_exact_and_parallelism_scales_with_input_size(spark, setting):
    setting(TASK_BYTES_KEY, 100_000)
    df = spark.range(12_000).selectExpr(
        "nullif(id % 3, 0) AS month",
        "if(id % 3 < 2 AND id >= 6, id div 6, NULL) AS item",
    )
    counts_df = count_distinct_ids(df, "month", "item")
    assert (
        max_stage_task_count(
            spark, lambda: assert_rows_equal(counts_df, [(None, 1999), (1, 1999)])
        )
        >= 20
    )
