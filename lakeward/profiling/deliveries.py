"""Anomaly detection that ranks new files by their deviation from the feed's baseline.

Each file is profiled on four metrics. A feed's baseline is the median and interquartile range of
each metric over historical files. Both are robust, so past outliers do not mask new ones.
The broadcast DataFrames have only one row per feed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    percentile_approx,
    timestamp_add,
    try_make_timestamp_ntz,
)

from lakeward.functions.times import seconds_between
from lakeward.mapping import RawTable, TableMapping
from lakeward.mapping.slices import CALENDAR_WIDTHS, slice_id
from lakeward.operators.transform import map_columns, typed_values
from lakeward.plans.typed import parse_records
from lakeward.sources.line_tables import summarize_files, filter_table_lines
from lakeward.sqltext import identifier

ANOMALY_THRESHOLD = 3.5

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


class _Metric(NamedTuple):
    name: str
    value: str
    least_spread: str


# A minimum spread avoids flagging tiny deviations in low-variance feeds. For rates it also
# accounts for small-sample noise: one bad field in ten rows is not significant.
_RATE_NOISE_SQL = (
    "greatest(0.005, sqrt(({median} + 1 / (kept_rows + 1)) / (kept_rows + 1)))"
)
_METRICS = (
    _Metric("size", "ln(line_count)", "0.25"),
    _Metric("delay", "delay_hours", "12"),
    _Metric("nulls", "null_share", _RATE_NOISE_SQL),
    _Metric("failures", "failure_share", _RATE_NOISE_SQL),
)


def profile_deliveries(lines: DataFrame, mapping: TableMapping) -> DataFrame:
    """Profile each file's size, arrival delay after its slice ends, and null and failure rates.

    ``null_share`` is the highest rate of null or empty values in any required column, and
    ``failure_share`` is the highest rate of cast failures in any column.
    """
    mapped_df = map_columns(parse_records(lines, mapping), mapping, keep=["file_path"])
    typed_cols = typed_values(mapped_df, mapping)
    is_blank = {
        name: expr(f"nvl(string({identifier(name)}), '') = ''") for name in typed_cols
    }
    cast_failures = [
        ~is_blank[name] & isnull(value) for name, value in typed_cols.items()
    ]
    quality_stats = mapped_df.groupBy("file_path").agg(
        count("*").alias("kept_rows"),
        _max_match_rate([is_blank[name] for name in mapping.required]).alias(
            "null_share"
        ),
        _max_match_rate(cast_failures).alias("failure_share"),
    )
    delay_seconds = seconds_between(_end_of_slice(mapping.raw), col("last_arrival"))
    files = filter_table_lines(summarize_files(lines), mapping.raw).select(
        lit(mapping.name).alias("table_name"),
        "file_path",
        slice_id(mapping.raw.partition_columns).alias("slice_id"),
        col("last_arrival").alias("arrived_at"),
        "line_count",
        (delay_seconds.cast("double") / 3600).alias("delay_hours"),
    )
    return files.join(quality_stats, "file_path", "left").fillna(
        0, quality_stats.columns[1:]
    )


def split_by_arrival(
    profiles: DataFrame, history_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split each feed's files by arrival into the earliest ``history_fraction`` and the rest."""
    cutoffs = profiles.groupBy("table_name").agg(
        percentile_approx("arrived_at", history_fraction).alias("_cutoff")
    )
    joined = profiles.join(broadcast(cutoffs), "table_name")
    history_df = joined.filter("arrived_at <= _cutoff")
    new_df = joined.filter("arrived_at > _cutoff")
    return history_df.drop("_cutoff"), new_df.drop("_cutoff")


def compute_baseline_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per feed, with the three quartiles of each metric as ``usual_<metric>``."""
    return profiles.groupBy("table_name").agg(
        *(
            expr(f"percentile_approx({value}, array(0.25, 0.5, 0.75)) AS usual_{name}")
            for name, value, _ in _METRICS
        )
    )


def rank_deliveries(profiles: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score files against their feed's baseline and rank them within the feed.

    ``score`` is the largest deviation of any metric from its median, in robust standard deviations,
    and ``reason`` names that metric. Files from a feed with no baseline score 0.
    """
    scores_sql = ", ".join(map(_anomaly_score_sql, _METRICS))
    scored = (
        profiles.join(broadcast(baselines), "table_name", "left")
        .selectExpr(*profiles.columns, f"array_max(array({scores_sql})) AS worst")
        .selectExpr("* EXCEPT (worst, kept_rows)", "worst.reason", "worst.score")
    )
    # Scores have two decimals, so ranking per-score counts avoids sending a whole feed to one task.
    score_window = Window.partitionBy("table_name").orderBy(desc("score"))
    higher_count = F.sum("count").over(score_window) - col("count")
    ranks = (
        scored.groupBy("table_name", "score")
        .count()
        .withColumn("rank", higher_count + 1)
    )
    return scored.join(ranks, ["table_name", "score"]).select(
        *scored.columns, "rank", (col("score") >= ANOMALY_THRESHOLD).alias("unusual")
    )


def _anomaly_score_sql(metric: _Metric) -> str:
    q1, median, q3 = (f"usual_{metric.name}[{quartile}]" for quartile in range(3))
    min_spread = metric.least_spread.format(median=median)
    spread = f"greatest(({q3} - {q1}) / {_NORMAL_IQR}, {min_spread})"
    score = f"round(nvl(abs({metric.value} - {median}) / {spread}, 0), 2)"
    return f"named_struct('score', {score}, 'reason', '{metric.name}')"


def _max_match_rate(predicates: list[Column]) -> Column:
    return array_max(array(lit(0), *map(count_if, predicates))) / count("*")


def _end_of_slice(raw: RawTable) -> Column:
    """Return the exclusive end timestamp of a file's calendar slice, or null if it has none."""
    column_by_partition = dict(zip(raw.partitions, raw.partition_columns))
    units = [name for name in CALENDAR_WIDTHS if name in column_by_partition]
    if "year" not in units:
        return lit(None).cast("timestamp_ntz")
    parts = (
        (
            col(column_by_partition[name]).try_cast("int")
            if name in units
            else lit(default)
        )
        for name, default in zip(CALENDAR_WIDTHS, (1, 1, 1, 0, 0))
    )
    return timestamp_add(units[-1], lit(1), try_make_timestamp_ntz(*parts, lit(0)))
