from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matledger.operators import sketches
from matledger.plans.estimates import queries
from matledger.plans.index import get_sql
from matledger.schemas import CELL_COLUMNS
from tests.comparing import connect, rows_of


@pytest.fixture(params=["usual_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_exact_results(data_dir, query_name, columns):
    return connect(data_dir).sql(get_sql(query_name)).select(columns).fetchall()


def is_within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 2)


def test_approx_audience_sizes_are_within_tolerance(spark, data_dir):
    sheet_ids = defaultdict(list)
    for sheet_id, *group_key in fetch_exact_results(data_dir, "moves_in_periods", "*"):
        sheet_ids[tuple(group_key)].append(sheet_id)
    result = rows_of(queries.approx_move_audience(spark, data_dir))
    assert [row[:4] for row in result] == sorted(
        (*key, len(ids)) for key, ids in sheet_ids.items()
    )
    assert all(
        is_within_tolerance(row[4], len(set(sheet_ids[row[:3]]))) for row in result
    )


def test_approx_audience_overlaps_are_within_tolerance(spark, data_dir):
    audience = defaultdict(set)
    for sheet_id, move in fetch_exact_results(
        data_dir, "moves_in_periods", "sheet_id, move"
    ):
        audience[move].add(sheet_id)
    result = rows_of(queries.approx_move_audience_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(audience), 2))
    for a, b, approx_union, approx_overlap in result:
        union = len(audience[a] | audience[b])
        assert is_within_tolerance(approx_union, union) and is_within_tolerance(
            approx_overlap, len(audience[a] & audience[b]), union
        )


def test_saturated_sketches_are_accurate_bounded_and_ignore_duplicates(spark, catalogs):
    def make_practice_rows(move_id, start, end):
        day = F.date_add(F.lit(date(2023, 1, 1)), (F.col("id") % 50).cast("int"))
        columns = {"sheet_id": F.col("id"), "date": day, "class_id": F.lit(1)}
        return spark.range(start, end).withColumns(
            columns | {"move_id": F.lit(move_id)}
        )

    moves_df = make_practice_rows(1, 0, 200_000).union(
        make_practice_rows(2, 150_000, 300_000)
    )
    tables = catalogs | {"moves_practiced": moves_df}
    duplicated_tables = catalogs | {
        "moves_practiced": moves_df.union(moves_df).repartition(3)
    }
    monthly_sketches = sketches.build_monthly_audience_sketches(tables)
    assert monthly_sketches.agg(F.max(F.length("audience"))).first()[0] < 70_000

    columns = ("move", "aggregation_value", "approx_sheets")
    sizes = rows_of(sketches.estimate_audience_sizes(monthly_sketches), *columns)
    assert sizes == rows_of(
        sketches.estimate_audience_sizes(
            sketches.build_monthly_audience_sketches(duplicated_tables)
        ),
        *columns,
    )
    assert is_within_tolerance(
        {row[:2]: row[2] for row in sizes}["Armbar", "overall"], 200_000
    )
    ((_, _, approx_union, approx_overlap),) = rows_of(
        sketches.estimate_audience_overlaps(tables)
    )
    assert is_within_tolerance(approx_union, 300_000) and is_within_tolerance(
        approx_overlap, 50_000, 300_000
    )


def test_approx_quantiles_have_bounded_rank_error(spark, data_dir):
    totals = defaultdict(Counter)
    columns = "dashboard_view, sheet_id, duration"
    for view, sheet_id, minutes in fetch_exact_results(
        data_dir, "attendance_in_views", columns
    ):
        totals[view][sheet_id] += minutes or 0
    result = rows_of(queries.approx_training_quantiles(spark, data_dir))
    assert len(result) == len(totals) * len(sketches.PERCENTILES)
    for view, percentile, num_sheets, minutes in result:
        sorted_totals = sorted(totals[view].values())
        ranks = range(
            bisect_left(sorted_totals, minutes) + 1,
            bisect_right(sorted_totals, minutes) + 1,
        )
        assert num_sheets == len(sorted_totals)
        assert (
            min(abs(rank - percentile * num_sheets / 100) for rank in ranks)
            <= 0.005 * num_sheets + 1
        )


def test_approx_log_profile_matches_column_statistics(spark, data_dir):
    log = connect(data_dir).table("attendance_log").to_arrow_table()
    result = {
        row[0]: row[1:] for row in queries.approx_log_profile(spark, data_dir).collect()
    }
    assert set(result) == set(CELL_COLUMNS)
    for column, (*stats, approx_distinct) in result.items():
        non_empty = [text for text in log[column].to_pylist() if text]
        assert stats == [len(log), len(log) - len(non_empty), max(map(len, non_empty))]
        assert is_within_tolerance(approx_distinct, len(set(non_empty)))


def test_approx_frequent_names_are_within_error_bounds(spark, data_dir):
    cells = [
        cell
        for cell in fetch_exact_results(data_dir, "log_cells", "catalog, name")
        if cell[1]
    ]
    counts = Counter(cells)
    totals = Counter(kind for kind, _ in cells)
    result = {
        r[:2]: r[2:]
        for r in rows_of(queries.approx_frequent_log_names(spark, data_dir))
    }
    assert {cell for cell, n in counts.items() if n >= 0.01 * totals[cell[0]]} <= set(
        result
    )
    for cell, (total, estimate) in result.items():
        assert total == totals[cell[0]]
        assert (
            counts[cell] >= 0.008 * total
            and abs(estimate - counts[cell]) <= 0.002 * total
        )


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name = F.when(F.col("id") % 100 == 0, "common").when(F.col("id") % 200 == 1, "rare")
    cells = dict.fromkeys(CELL_COLUMNS, F.lit("")) | {
        "class": name.otherwise(F.col("id").cast("string"))
    }
    log = spark.range(400_000).withColumns(cells)
    ((_, frequent_name, _, count),) = rows_of(sketches.find_frequent_names(log))
    assert frequent_name == "common" and abs(count - 4000) <= 800
