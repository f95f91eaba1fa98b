"""Tests for profiling reports on small feeds.

Estimates and searches are checked against brute-force results.
All files, malformed lines and names are synthetic.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from lakeward import define_table
from lakeward.mapping import ColumnType
from lakeward.operators.joins import BROADCAST_BYTES_KEY
from lakeward.plans.typed import parse_records, typed_rows
from lakeward.profiling import (
    comparison,
    deliveries,
    field_names,
    fields,
    keys,
    losses,
    raw_zone,
    resends,
)
from lakeward.profiling.drafting import infer_mapping
from lakeward.profiling.preview import sample_preview
from lakeward.session import create_report_df
from lakeward.sources.lake import scan_lake
from tests.helpers import (
    assert_rows_equal,
    items_mapping,
    items_path,
    line_table,
    collect_rows,
)

ITEMS_MAPPING = items_mapping(where_condition="row_num > 1", remove_quotes='"')


def test_file_structure_detects_expected_reordered_and_missing_headers(spark):
    files = {
        items_path(1): ['"id"|name|extra', "", "1", "1|a|b", '"id"|name|extra'],
        items_path(2): ["NAME|ID"],
        items_path(3): ["", "", "1|a"],
        "shop/items/stray": ["ID|NAME"],
    }
    assert_rows_equal(
        raw_zone.profile_file_structure(
            line_table(spark, files), ITEMS_MAPPING, ["ID", "NAME"]
        ),
        [
            (items_path(1), "usual", 4, 1, 1, 2, 1),
            (items_path(2), "reordered", 0, 0, 0, 0, 0),
            (items_path(3), "absent", 2, 1, 0, 0, 1),
        ],
    )


def test_partition_gaps_cover_date_range_and_ignore_invalid_dates(spark):
    line_counts = {
        "02/day=27": 1,
        "02/day=28": 4,
        "02/day=30": 50,
        "03/day=02": 6,
        "03/day=03": 11,
    }
    files = {
        f"shop/items/year=2021/month={day}/a": ["x"] * count
        for day, count in line_counts.items()
    }
    raw = items_mapping(partitions="year,month,day").raw
    daily_stats = [
        (1, 0.2, "thin"),
        (4, 0.8, "usual"),
        (0, 0.0, "missing"),
        (6, 1.2, "usual"),
        (11, 2.2, "heavy"),
    ]
    expected = [
        (date(2021, 2, 27) + timedelta(days), *row)
        for days, row in enumerate(daily_stats)
    ]
    assert_rows_equal(raw_zone.slice_gaps(line_table(spark, files), raw), expected)
    assert_rows_equal(raw_zone.slice_gaps(line_table(spark, {}), raw), [])


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_duplicate_files_require_identical_lines_in_same_order(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_BYTES_KEY, broadcast_bytes)
    original_path = items_path(1, "z.csv")
    files = dict.fromkeys(
        [original_path, items_path(1), items_path(2), "shop/items/stray"],
        ["h", "1", "2"],
    )
    files |= {items_path(3): ["h", "2", "1"], items_path(4): ["h", "1", "2", "2"]}
    files |= {items_path(5): ["h"], items_path(6): ["h"]}
    lines = line_table(spark, files, {original_path: datetime(2021, 1, 1)})
    assert_rows_equal(
        resends.find_duplicate_files(lines, ITEMS_MAPPING.raw),
        [
            (items_path(1), original_path, 3, True),
            (items_path(2), original_path, 3, False),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_near_duplicate_scores_approximate_exact_jaccard_similarity(
    spark, setting, monkeypatch, broadcast_bytes
):
    setting(BROADCAST_BYTES_KEY, broadcast_bytes)
    monkeypatch.setattr(resends, "_TILE_FILES", 2)
    rng = random.Random(5)
    bodies = [[], [""], ["only"], ["only", "only", ""]]
    for group_id, size in enumerate((4, 60, 9000)):
        base_lines = [f"{group_id}|{n}" for n in range(size)]
        bodies += [
            rng.sample(base_lines, int(size * fraction))
            for fraction in (1, 1, 1, 0.9, 0.75, 0.3)
        ]
    files = {
        items_path(n % 2 + 1, f"{n}.csv"): [f"header {n}", *body]
        for n, body in enumerate(bodies)
    }
    line_sets = {path: set(lines[1:]) - {""} for path, lines in sorted(files.items())}
    exact_jaccard = {
        (a, b): len(line_sets[a] & line_sets[b])
        / max(len(line_sets[a] | line_sets[b]), 1)
        for a, b in combinations(line_sets, 2)
    }

    matches = collect_rows(
        resends.find_near_duplicate_files(
            line_table(spark, files), ITEMS_MAPPING.raw, all_pairs=True
        )
    )

    pair_counts = Counter((a, b) for a, b, _, _ in matches)
    assert set(pair_counts.values()) == {1}
    assert {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.7
    } <= pair_counts.keys()
    for a, b, estimate, same_partition in matches:
        assert exact_jaccard[a, b] >= 0.4 and estimate == pytest.approx(
            exact_jaccard[a, b], abs=0.1
        )
        assert same_partition == (a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0])


def test_near_duplicates_are_paired_only_with_first_file(spark):
    file_lines = ["header", *map(str, range(50))]
    first_path, *other_paths = (items_path(1, f"{name}.csv") for name in "abcde")
    files = dict.fromkeys([first_path, *other_paths], file_lines) | {
        other_paths[-1]: file_lines[:-2]
    }
    matches = resends.find_near_duplicate_files(
        line_table(spark, files), ITEMS_MAPPING.raw
    )
    assert_rows_equal(
        matches.select("path_a", "path_b"), [(first_path, path) for path in other_paths]
    )


def test_key_discovery_matches_brute_force_search(spark):
    rng = random.Random(6)
    cardinalities = {"a": 3, "b": 12, "c": 40, "d": 700, "e": 2500}
    rows = [
        (rng.randrange(2), *(rng.randrange(n) or None for n in cardinalities.values()))
        for _ in range(400)
    ]
    df = create_report_df(
        spark, rows, "part int, " + ", ".join(f"{name} int" for name in cardinalities)
    )
    expected = []
    for size in range(1, len(cardinalities) + 1):
        for indices in combinations(range(len(cardinalities)), size):
            names = tuple(list(cardinalities)[i] for i in indices)
            distinct_count = len(
                {(row[0], *(row[i + 1] for i in indices)) for row in rows}
            )
            if distinct_count >= 380 and not any(
                set(key[0]) < set(names) for key in expected
            ):
                expected.append((names, distinct_count, 400 - distinct_count))

    assert len({len(key[0]) for key in expected}) > 1
    assert keys.discover_keys(df, list(cardinalities), ["part"]) == sorted(expected)
    assert keys.discover_keys(df.union(df), list(cardinalities), ["part"]) == []


def test_key_discovery_finds_keys_at_uniqueness_threshold_in_large_table(spark):
    df = spark.range(100_000).selectExpr(
        "greatest(id, 5000) AS just", "greatest(id, 5001) AS nearly", "id % 2 AS few"
    )
    assert keys.discover_keys(df, ["just", "nearly", "few"]) == [
        (("few", "nearly"), 95_000, 5000),
        (("just",), 95_000, 5000),
    ]


def test_key_discovery_prunes_candidates_by_cardinality_bound(spark, monkeypatch):
    counted_candidates = []
    original_count_keys = keys._count_keys

    def count_keys_spy(rows, sets, within):
        counted_candidates.extend("".join(sorted(candidate)) for candidate in sets)
        return original_count_keys(rows, sets, within)

    monkeypatch.setattr(keys, "_count_keys", count_keys_spy)
    df = spark.range(8000).selectExpr(
        "id % 20 AS a", "id div 20 % 20 AS b", "id div 400 AS c"
    )
    assert keys.discover_keys(df, list("abc")) == [(("a", "b", "c"), 8000, 0)]
    assert counted_candidates == ["a", "b", "c", "abc"]


def test_key_summaries_are_stored_per_partition_and_merge_without_double_counting(
    spark, zones
):
    mapping = items_mapping(zones)
    for month, ids in ((1, range(30_000)), (2, range(20_000, 50_000)), (3, ["x"])):
        lines = line_table(spark, {items_path(month): list(map(str, ids))})
        table = keys.store_key_summaries(lines, mapping, ["id"])
    estimates = keys.estimate_distinct(
        scan_lake(spark, table), ["id"], table.partitions
    )
    exact_counts = {
        "2021/01": 30_000,
        "2021/02": 30_000,
        "2021/03": 0,
        "2021": 50_000,
        "all": 50_000,
    }
    assert dict(
        collect_rows(estimates.select("scope_id", "distinct_id"))
    ) == pytest.approx(exact_counts, rel=0.04)


def test_drift_approximates_ks_statistic_with_ties_and_small_groups(spark):
    rng = random.Random(7)
    groups = {
        "shifted": (
            [rng.gauss(0, 1) for _ in range(30_000)],
            [rng.gauss(0.5, 1) for _ in range(20_000)],
        ),
        "tied": ([0.0] * 900 + [1.0] * 100, [0.0] * 500 + [1.0] * 500),
        "tiny": ([1.0, 2.0, 3.0], [2.0]),
        "same": ([5.0], [5.0, 5.0]),
    }

    def compute_ks_statistic(old, new):
        old, new = sorted(old), sorted(new)
        return max(
            abs(bisect_right(old, x) / len(old) - bisect_right(new, x) / len(new))
            for x in old + new
        )

    def make_sample_df(index):
        rows = [
            (name, value)
            for name, samples in groups.items()
            for value in [*samples[index], None]
        ]
        return create_report_df(
            spark, [*rows, (f"only {index}", 1.0)], "name string, amount double"
        )

    drift = comparison.amount_drift(
        make_sample_df(0), make_sample_df(1), "amount", ["name"]
    ).select("name", "drift")
    expected = {
        name: compute_ks_statistic(*samples) for name, samples in groups.items()
    }
    assert dict(collect_rows(drift)) == pytest.approx(expected, abs=0.01)


def test_diff_by_key_compares_rows_as_multisets(spark):
    old_rows = [
        (1, None),
        (2, "a"),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (6, None),
        (None, "a"),
    ]
    new_rows = [(1, None), (2, "a "), (3, "a"), (5, "a"), (6, "")]
    dfs = (
        create_report_df(spark, rows, "id bigint, name string")
        for rows in (old_rows, new_rows)
    )
    assert_rows_equal(
        comparison.diff_by_key(*dfs, ITEMS_MAPPING),
        [
            (2, "changed", 1, 1, "name"),
            (3, "changed", 2, 1, None),
            (4, "removed", 1, 0, None),
            (5, "added", 0, 1, None),
            (6, "changed", 1, 1, "name"),
        ],
    )


def test_reconciliation_sums_are_exact_for_max_decimal_values(spark):
    mapping = items_mapping(columns=[{"new_name": "total", "data_type": "decimal"}])
    max_amount = Decimal("9999999999999999.99")
    lines = line_table(spark, {items_path(1): [str(max_amount)] * 3 + ["x"]})
    lake_df = spark.createDataFrame(
        [(max_amount, "2021", "01"), (None, "2021", "02")], mapping.lake.struct
    )
    assert_rows_equal(
        comparison.reconcile(lines, lake_df, mapping, "total"),
        [
            ("2021", "01", 4, 4, 1, max_amount * 3, max_amount, 3, 0),
            ("2021", "02", 0, 0, 1, 0, 0, 0, 1),
        ],
    )


def test_json_key_profile_counts_once_per_line_and_checks_last_case_variant_for_null(
    spark,
):
    files = {
        items_path(1): ['{"ID": 1, "id": null, "x": {"y": 1}}', "[]"],
        items_path(2): ['{"Id": null, "id": 2}'],
    }
    key_profile = fields.profile_json_keys(
        line_table(spark, files), items_mapping(source_format="json").raw
    )
    assert_rows_equal(
        key_profile,
        [
            ("id", 2, 1, 3, True, "2021/01", "2021/02"),
            ("x", 1, 0, 1, False, "2021/01", "2021/01"),
        ],
    )


def test_profiles_include_fields_without_values(spark):
    records = create_report_df(
        spark, [("1", None), ("300", None), ("", None)], "a string, b string"
    )
    candidate_types = [ColumnType("tinyint"), ColumnType("smallint")]
    suggested_types = fields.suggest_types(records, ["a", "b"], candidate_types)
    assert_rows_equal(
        suggested_types, [("a", "smallint", 2, 1, 2, 3), ("b", "varchar", 0, 3, 0, 0)]
    )
    assert_rows_equal(
        fields.field_widths(records, ["a", "b"]),
        [("a", 3, 3, 1, 3, 3), ("b", 0, *[None] * 4)],
    )
    assert_rows_equal(
        fields.field_widths(records.filter("false"), ["a"]), [("a", 0, *[None] * 4)]
    )
    empty_df = parse_records(
        line_table(spark, {items_path(1): ["ID|NAME"]}), ITEMS_MAPPING
    )
    assert_rows_equal(
        losses.truncations(empty_df, ITEMS_MAPPING),
        [("shop_items", "name", 5, 0, 0, 0, None)],
    )


def test_preview_sample_is_uniform_and_stable_after_repartition(spark):
    files = {
        items_path(1, f"{size}.csv"): ["ID", *["7|same"] * size]
        for size in (1000, 3000)
    }
    lines = line_table(spark, files | {items_path(2): ["ID", '"x"|longer']})

    sample = collect_rows(sample_preview(lines, ITEMS_MAPPING, per_slice=400))

    assert_rows_equal(
        sample_preview(lines.repartition(5), ITEMS_MAPPING, per_slice=400), sample
    )
    assert len(set(sample)) == 401 and min(row[1] for row in sample) > 1
    assert (items_path(2), 2, '"x"|longer', None, "longe", "2021", "02") in sample
    assert 70 < sum(row[0].endswith("1000.csv") for row in sample) < 130


def test_predicts_field_names_of_unseen_files_regardless_of_header_or_position(spark):
    rng = random.Random(8)
    value_generators = {
        "ID": lambda: str(rng.randrange(10**6)),
        "NAME": lambda: rng.choice(["Bolt", "nut", "Washer 2", ""]),
        "PRICE": lambda: rng.choice([f"{rng.random() * 99:.2f}", "\\N"]),
    }
    names = list(value_generators)

    def make_lines(order):
        return ["|".join(value_generators[name]() for name in order) for _ in range(30)]

    mapping = items_mapping(
        columns=[{"new_name": name, "data_type": "varchar"} for name in names]
    )
    training_files = {
        items_path(1): ["id|name|price", *make_lines(names)],
        items_path(2): ["PRICE|NAME|ID", *make_lines(names[::-1])],
    }
    field_orders = {items_path(3, f"{n}.csv"): rng.sample(names, 3) for n in range(10)}
    unseen_lines = line_table(
        spark,
        {
            path: ["ID|NAME|PRICE", *make_lines(order)]
            for path, order in field_orders.items()
        },
    )

    model = field_names.train_field_model(
        line_table(spark, training_files), mapping, names
    )
    predictions = field_names.predict_field_names(unseen_lines, mapping, names, model)

    expected = [
        (path, n, name)
        for path, order in field_orders.items()
        for n, name in enumerate(order, 1)
    ]
    assert_rows_equal(
        predictions.select("file_path", "field_no", "predicted_name"), expected
    )
    untrained_predictions = field_names.predict_field_names(
        unseen_lines, mapping, names, model.filter("false")
    )
    assert_rows_equal(
        untrained_predictions.select("predicted_name", "confidence"),
        [("ID", 1 / 3)] * 30,
    )


def test_injected_anomalies_rank_above_normal_deliveries(spark):
    rng = random.Random(9)

    def make_lines(size=None):
        return ["ID", *(f"{n}|a" for n in range(size or rng.randint(180, 220)))]

    historical_files = {items_path(5, f"past{n}"): make_lines() for n in range(20)}
    new_files = {items_path(5, f"usual{n}"): make_lines() for n in range(5)}
    anomalies = {
        "size": ["ID"],
        "delay": make_lines(),
        "nulls": make_lines(150) + ["|a"] * 50,
        "failures": make_lines(150) + ["x|a"] * 50,
    }
    new_files |= {items_path(5, reason): lines for reason, lines in anomalies.items()}
    late_arrivals = {items_path(5, "delay"): datetime(2021, 7, 1)}

    baseline = deliveries.compute_baseline_profiles(
        deliveries.profile_deliveries(
            line_table(spark, historical_files), ITEMS_MAPPING
        )
    )
    ranked = deliveries.rank_deliveries(
        deliveries.profile_deliveries(
            line_table(spark, new_files, late_arrivals), ITEMS_MAPPING
        ),
        baseline,
    )

    flagged = ranked.filter("unusual OR rank <= 4").selectExpr(
        "file_path", "reason", "unusual AND rank <= 4"
    )
    assert_rows_equal(
        flagged, [(items_path(5, reason), reason, True) for reason in anomalies]
    )


def test_inferred_mapping_loads_unknown_feed(spark):
    def make_line(n: int) -> str:
        sold_on = date(2021, 1, 1) + timedelta(n % 50)
        note = "ab" * (n % 4)
        amount = f"{n % 7}.000,{n % 2}5-"
        return (
            f'{n // 3};{n % 3 + 1};"{note}";{amount};{sold_on:%d.%m.%Y};{"tf"[n % 2]}'
        )

    header = "Bill No;Item;Note;Amount;Sold on;Paid"
    files = {
        f"till/bills/2021/{site}/a.txt": [header, *map(make_line, range(300)), "cut"]
        for site in ("north", "south")
    }
    lines = line_table(
        spark,
        files | {"till/bills/_tmp/x/a.txt": ["junk"], "till/bills/readme": ["junk"]},
    )

    draft = infer_mapping(lines)
    mapping = define_table(draft.flow, draft.definition)

    assert (mapping.name, mapping.partitions, mapping.raw.bare_folders) == (
        "till_bills",
        ("year", "folder_1"),
        True,
    )
    assert mapping.key == ["bill_no", "item"]
    assert mapping.required == ["bill_no", "item", "amount", "sold_on", "paid"]
    actual = typed_rows(lines, mapping).filter(
        "bill_no = 2 AND item = 2 AND folder_1 = 'north'"
    )
    assert_rows_equal(
        actual,
        [(2, 2, "ababab", Decimal("-0.15"), date(2021, 1, 8), False, "2021", "north")],
    )
    assert infer_mapping(lines.filter("false")) is None


def test_infer_mapping_detects_composite_key_and_sparse_fields_and_reports_data_loss(
    spark,
):
    def make_line(n: int) -> str:
        code = "longcode" if n < 34 else "ab"
        count = "n/a" if n == 500 else "5"
        return f"{n // 100}|{n // 10 % 10}|{n % 10}|{code}|{count}" + "|rare" * (
            n >= 985
        )

    files = {
        "till/bills/a.txt": list(map(make_line, range(1000))),
        "till/bills/old/b.txt": ["x"],
    }
    draft = infer_mapping(line_table(spark, files))
    mapping = define_table(draft.flow, draft.definition)

    assert mapping.key == ["col1", "col2", "col3"]
    code_col, _, sparse_col = mapping.columns[3:]
    assert (code_col.type, sparse_col.type.width, sparse_col.nullable) == (
        ColumnType("varchar", 8),
        4,
        True,
    )
    assert draft.to_toml().splitlines()[-2:] == [
        "# col5: 1 of 1000 values become null",
        '# left out: "till/bills/old/b.txt", 1 lines',
    ]
