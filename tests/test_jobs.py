"""Tests that run the built-in jobs on a feed export and compare the results with DuckDB."""

from __future__ import annotations

import inspect
import pkgutil
from collections import Counter
from importlib import import_module
from itertools import combinations
from statistics import mean

import pytest

import lakeward.jobs
from lakeward.jobs import (
    deliveries,
    deliveries_sql,
    lake_tables,
    lake_tables_sql,
    loads,
    mapping_aids,
    mapping_aids_sql,
    reloads,
)
from lakeward.jobs.feeds import ORDER_HEADER, load_feeds_project
from lakeward.session import run_concurrently
from tests.helpers import assert_rows_equal, query_export, collect_rows


def jobs_with_sql() -> list:
    """Return a test case for each job with a matching constant in its sibling ``*_sql`` module."""
    cases = []
    module_names = {
        module.name for module in pkgutil.iter_modules(lakeward.jobs.__path__)
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        job_module, sql_module = (
            import_module(f"lakeward.jobs.{name}{suffix}") for suffix in ("", "_sql")
        )
        for job_name, job in inspect.getmembers(job_module, inspect.isfunction):
            if sql := getattr(sql_module, job_name.upper(), None):
                cases.append(pytest.param(job, sql, id=job_name))
    return cases


@pytest.fixture(scope="module")
def export(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def outcomes(spark, export, request) -> dict:
    """Run the selected jobs concurrently, which is faster and also tests their isolation."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    jobs = [case["job"] for case in cases if "job" in case]
    tasks = [lambda job=job: job(spark, str(export)).toArrow() for job in jobs]
    return dict(zip(jobs, run_concurrently(spark, tasks, max_parallel=4)))


@pytest.mark.parametrize("job, sql", jobs_with_sql())
def test_job_output_matches_reference_sql(outcomes, export, job, sql):
    result = outcomes[job].result()
    expected = query_export(export, sql)
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_rows_equal(result, collect_rows(expected))


def test_job_does_not_modify_session_config(spark, data_root):
    session = spark.newSession()
    conf_before = session.conf.getAll
    loads.load_orders_slice(session, str(data_root / "sf0.001")).count()
    assert session.conf.getAll == conf_before


def test_restart_job_raises_if_injected_failure_does_not_occur(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(reloads, "LoadOptions", lambda where_condition: None)
    with pytest.raises(RuntimeError, match="did not stop"):
        reloads.restart_load_after_stop(spark, str(data_root / "sf0.001"))


def test_compaction_writes_one_file_per_month_and_preserves_rows(spark, export):
    result = lake_tables.compact_lake_slices(spark, str(export)).toArrow()
    expected = query_export(export, lake_tables_sql.LEDGER_SLICE_CONTENTS)
    assert_rows_equal(result.select(expected.column_names), collect_rows(expected))
    assert set(collect_rows(result.select(["files_before", "files_after"]))) == {(8, 1)}


def test_data_dictionary_combines_metadata_and_column_stats(spark, export):
    result = lake_tables.document_flow_tables(spark, str(export))
    expected = query_export(export, lake_tables_sql.SALES_COLUMN_NULLS)
    assert_rows_equal(result.select(*expected.column_names), collect_rows(expected))

    order_id_df = result.filter("column_name = 'order_id'").drop(*expected.column_names)
    (id_range,) = collect_rows(
        query_export(export, "SELECT min(order_id), max(order_id) FROM lake_orders")
    )
    table_metadata = (
        "Sales orders, extracted monthly with a header line",
        "sales monthly",
    )
    column_metadata = ("bigint", "Order number", True, True, False)
    assert_rows_equal(
        order_id_df, [(*table_metadata, *column_metadata, *map(str, id_range))]
    )


def test_approx_distinct_key_counts_are_within_five_percent(spark, export):
    approx_rows = sorted(
        collect_rows(deliveries.approx_distinct_keys(spark, str(export)))
    )
    exact_rows = sorted(
        collect_rows(query_export(export, deliveries_sql.EXACT_DISTINCT_KEYS))
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_reload_drift_is_within_tolerance(spark, export):
    approx_rows = sorted(
        collect_rows(deliveries.approx_reload_drift(spark, str(export)))
    )
    exact_rows = sorted(
        collect_rows(query_export(export, deliveries_sql.EXACT_RELOAD_DRIFT))
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row == (*exact_row[:4], pytest.approx(exact_row[4], abs=0.01))


def test_approx_file_overlap_finds_all_high_overlap_pairs(spark, export):
    exact_rows = collect_rows(query_export(export, deliveries_sql.EXACT_FILE_OVERLAP))
    exact_overlaps = {(a, b, same): overlap for a, b, overlap, same in exact_rows}
    approx_rows = collect_rows(deliveries.approx_file_overlap(spark, str(export)))
    approx_overlaps = {(a, b, same): overlap for a, b, overlap, same in approx_rows}
    assert {
        pair for pair, overlap in exact_overlaps.items() if overlap >= 0.7
    } <= approx_overlaps.keys()
    assert approx_overlaps == pytest.approx(
        {pair: exact_overlaps[pair] for pair in approx_overlaps}, abs=0.1
    )
    assert min(exact_overlaps[pair] for pair in approx_overlaps) >= 0.4


def test_predicted_field_names_match_headers_of_held_out_files(spark, export):
    predictions = collect_rows(deliveries.learn_field_positions(spark, str(export)))
    labelled = [
        (position, label, predicted)
        for _, position, label, predicted, _ in predictions
        if label
    ]
    reordered = [row for row in labelled if ORDER_HEADER[row[0] - 1] != row[1]]
    assert mean(label == predicted for _, label, predicted in labelled) >= 0.99
    assert mean(label == predicted for _, label, predicted in reordered) >= 0.99
    assert all(
        "year=2023" not in path and 0 <= confidence <= 1
        for path, *_, confidence in predictions
    )


def test_new_deliveries_are_ranked_by_anomaly_score_per_feed(spark, export):
    ranked = deliveries.flag_unusual_deliveries(spark, str(export)).collect()
    assert len({row.table_name for row in ranked}) == 4
    for row in ranked:
        higher_scoring = [
            other
            for other in ranked
            if other.table_name == row.table_name and other.score > row.score
        ]
        assert row.rank == len(higher_scoring) + 1
    assert all(row.unusual for row in ranked if row.line_count == 1)
    assert mean(row.unusual for row in ranked) < 0.35


def test_preview_uniformly_samples_100_rows_per_month(spark, export):
    population = query_export(export, mapping_aids_sql.PREVIEW_POPULATION)
    relative_positions = {row[:-1]: row[-1] for row in collect_rows(population)}
    sample = collect_rows(mapping_aids.sample_load_preview(spark, str(export)))
    assert Counter(row[-2:] for row in set(sample)) == {
        row[-2:]: 100 for row in relative_positions
    }
    assert 0.45 < mean(relative_positions[row] for row in sample) < 0.55


def test_ledger_candidate_keys_match_brute_force_search(spark, export):
    ledger = query_export(export, "FROM lake_postings")
    expected = []
    for size in range(1, len(mapping_aids.KEY_CANDIDATES) + 1):
        for columns in combinations(mapping_aids.KEY_CANDIDATES, size):
            distinct_count = len(
                set(
                    collect_rows(ledger.select(["slice_year", "slice_month", *columns]))
                )
            )
            has_smaller_key = any(
                set(key[0].split(",")) < set(columns) for key in expected
            )
            if distinct_count * 100 >= ledger.num_rows * 95 and not has_smaller_key:
                expected.append(
                    (
                        ",".join(columns),
                        size,
                        distinct_count,
                        ledger.num_rows - distinct_count,
                    )
                )
    assert_rows_equal(
        mapping_aids.discover_candidate_keys(spark, str(export)), expected
    )


def test_inferred_mappings_are_consistent_with_handwritten_mappings(spark, export):
    type_families = {
        "integer": "bigint",
        "float": "decimal",
        "double": "decimal",
        "char": "varchar",
    }
    inferred_rows = mapping_aids.draft_mapping_from_files(spark, str(export)).collect()
    assert len({row.table_name for row in inferred_rows}) == 4
    for name in {row.table_name for row in inferred_rows}:
        expected = load_feeds_project().flow(name.split("_")[0]).table(name)
        rows_by_field = {
            row.source_name: row for row in inferred_rows if row.table_name == name
        }
        for column in expected.columns:
            row, declared_type = rows_by_field[column.field], expected.type_of(column)
            assert (row.folder, row.bare_folders) == (
                expected.raw.folder,
                expected.raw.bare_folders,
            )
            assert (row.has_header, row.remove_quotes) == (
                expected.only_skips_header,
                expected.remove_quotes,
            )
            assert row.field_delimiter == (
                None if expected.raw.is_json else expected.raw.delimiter
            )
            assert type_families.get(row.data_type, row.data_type) == type_families.get(
                declared_type.kind, declared_type.kind
            )
            assert row.is_key == column.key
            assert row.is_required or column.nullable
            if declared_type.kind in ("date", "timestamp"):
                assert row.length == declared_type.format
            if declared_type.kind == "decimal":
                assert row.decimal_format == declared_type.format
