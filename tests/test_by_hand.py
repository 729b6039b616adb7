"""Test analytics and data quality queries against hand-computed values for three synthetic athletes.

The tables cover ties, unknown IDs, a duplicate move name, a year boundary and inactive months.
"""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from matledger.operators import itemsets, validation
from matledger.plans.index import discover_queries
from tests import small
from tests.building import write_tables
from tests.comparing import rows_of
from tests.small import make_export, make_log_row

# A consecutive Saturday, Sunday and Monday, plus a Monday fourteen weeks later.
SAT = date(2022, 12, 31)
SUN = date(2023, 1, 1)
MON = date(2023, 1, 2)
APRIL = date(2023, 4, 10)
ARMBAR = 1
SWEEP = 2
CHOKE = 3
SWEEP_AGAIN = 4
GUARD = 1
MOUNT = 2
UNKNOWN = 99


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def skills(id_column, *rows):
    return make_records(
        f"id sheet_id date class_id {id_column}", *((n, *r) for n, r in enumerate(rows))
    )


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


TABLES = {
    "class_catalog": make_records(
        "id name type duration location",
        (1, "Camp", "Gi", 300, "Main"),
        (2, "Video", "Solo", 30, "Online"),
        (3, "Unused", "Gi", 60, "Main"),
    ),
    "move_catalog": make_records(
        "id name type",
        (ARMBAR, "Armbar", "Lock"),
        (SWEEP, "Sweep", "Turn"),
        (CHOKE, "Choke", "Lock"),
        (SWEEP_AGAIN, "Sweep", "Turn"),
    ),
    "position_catalog": make_records("id name", (GUARD, "Guard"), (MOUNT, "Mount")),
    "class_attendance": make_records(
        "sheet_id date class_id notes updated_at",
        (
            1,
            SAT,
            1,
            "ARMBAR, then a choke; no sweeps",
            utc(2023, 5, 7, 23, 59, 59, 999_999),
        ),
        (1, SUN, 1),
        (1, MON, 2),
        (1, APRIL, UNKNOWN),
        (2, SUN, 1, None, utc(2023, 5, 8)),
        (3, APRIL, UNKNOWN),
    ),
    "moves_practiced": skills(
        "move_id",
        (1, SAT, 1, ARMBAR),
        (1, SAT, 1, SWEEP),
        (1, SAT, 1, SWEEP_AGAIN),
        (1, SUN, 1, ARMBAR),
        (1, MON, 2, ARMBAR),
        (1, APRIL, UNKNOWN, UNKNOWN),
        (2, SUN, 1, SWEEP),
        (2, MON, 1, CHOKE),
    ),
    "positions_practiced": skills(
        "position_id", (1, SAT, 1, GUARD), (1, SUN, 1, GUARD), (2, SUN, 1, MOUNT)
    ),
    # DST began in New York on Sunday 12 March 2023, so local noon moved from 17:00 to 16:00 UTC.
    "attendance_log": [
        make_log_row(1, "1/1/2023", "Camp", "", ["Mount"], ["Sweep"], sheet_id=2),
        make_log_row(2, "2023-03-04", "Camp", sheet_id=3)
        | {"entered_at": utc(2023, 3, 5, 17)},
        make_log_row(3, "2023-03-05", "Camp", sheet_id=4)
        | {"entered_at": utc(2023, 3, 12, 16)},
        make_log_row(4, "3/5/2023", "Camp", sheet_id=4)
        | {"entered_at": utc(2023, 3, 12, 16, 0, 1)},
        make_log_row(5, "2023-02-30", "", "", [" "], ["sweep", "sweep"]),
    ],
    "sheet_exports": [
        make_export(
            7, ["2023-01-01,Camp", "2023-01-01,Camp", "2023-01-02,Camp"], day=1
        ),
        make_export(6, ["2023-01-01,Camp"], day=2, header="Date"),
        make_export(5, ['"2023-01-01",Camp,', "2023-01-03,Camp"], day=3),
    ],
}

NO_FILTER = "true"
EXPECTED = {
    ("monthly_trend", "sheet_id = 1"): [
        (1, "2022-12", 1, 1, 1, None),
        (1, "2023-01", 2, 3, 1.5, None),
        (1, "2023-02", 0, 3, 1, None),
        (1, "2023-03", 0, 3, 2 / 3, None),
        (1, "2023-04", 1, 4, 1 / 3, None),
    ],
    ("attendance_trend_fit", NO_FILTER): [(1, 5, -0.2, 1.2, 1 / 7)],
    ("training_streaks", "sheet_id < 3"): [
        (1, date(2022, 12, 26), MON, 2, 3, None, True),
        (1, APRIL, APRIL, 1, 1, 13, False),
        (2, date(2022, 12, 26), date(2022, 12, 26), 1, 1, None, True),
    ],
    ("hour_milestones", NO_FILTER): [(1, 10, SUN, 2, 1)],
    ("rolling_training_load", "sheet_id = 1"): [
        (1, SAT, 300, 300, 300, 4),
        (1, SUN, 300, 600, 600, 4),
        (1, MON, 30, 630, 630, 4),
        (1, APRIL, 0, 0, 0, None),
    ],
    ("cohort_retention", "cohort < '2023-04'"): [
        *(
            ("2022-12", n, 1, active, active)
            for n, active in enumerate([1, 1, 0, 0, 1])
        ),
        *(("2023-01", n, 1, active, active) for n, active in enumerate([1, 0, 0, 0])),
    ],
    ("late_entry_report", NO_FILTER): [("2023-03", 3, 1, 1, 7)],
    ("kpi_summary", NO_FILTER): [
        ("Main", "2022", "1 months", 1, 5, 1),
        ("Main", "2023", "1 months", 2, 10, 2),
        ("Main", "Overall", "2 months", 3, 15, 2),
        ("Online", "2023", "1 months", 1, 0.5, 1),
        ("Online", "Overall", "1 months", 1, 0.5, 1),
    ],
    ("location_leaderboard", "location = 'Main'"): [
        ("Main", "2022", 1, 1, 300, 1, 1),
        ("Main", "2023", 1, 1, 300, 1, 2),
        ("Main", "2023", 2, 1, 300, 1, 2),
        ("Main", "Overall", 1, 2, 600, 1, 2),
        ("Main", "Overall", 2, 1, 300, 2, 2),
    ],
    ("class_mix", "grouped_by IN ('', 'location')"): [
        ("", None, None, None, 6, 930, 3),
        ("location", None, None, None, 2, None, 2),
        ("location", "Main", None, None, 3, 900, 2),
        ("location", "Online", None, None, 1, 30, 1),
    ],
    ("class_headcounts", NO_FILTER): [
        (1, "Camp", 2, 3, 1.5, 2, SUN),
        (2, "Video", 1, 1, 1, 1, MON),
        (3, "Unused", 0, 0, None, None, None),
    ],
    ("skill_rank_changes", "skill_type = 'move'"): [
        ("move", "2022", "Armbar", 1, 1 / 3, 2, None, None),
        ("move", "2022", "Sweep", 2, 2 / 3, 1, None, None),
        ("move", "2023", "Armbar", 2, 0.5, 1, 2, 1),
        ("move", "2023", "Choke", 1, 0.25, 2, None, None),
        ("move", "2023", "Sweep", 1, 0.25, 2, 1, -1),
    ],
    ("move_type_mix", NO_FILTER): [
        (1, "Lock", 3, 0.6, 1, 0.5),
        (1, "Turn", 2, 0.4, 1, 1),
        (2, "Lock", 1, 0.5, 1, 0.5),
        (2, "Turn", 1, 0.5, 1, 1),
    ],
    ("skills_due_for_review", NO_FILTER): [(1, "move", "Armbar", 3, MON, 98, 1)],
    ("position_move_affinity", NO_FILTER): [
        ("Guard", "Armbar", 2, 1, 1.5),
        ("Guard", "Sweep", 1, 0.5, 0.75),
        ("Mount", "Sweep", 1, 1, 1.5),
    ],
    ("move_transitions", NO_FILTER): [
        ("Armbar", "Armbar", 2, 1, 1),
        ("Sweep", "Armbar", 1, 1, 0.5),
        ("Sweep", "Choke", 1, 1, 0.5),
    ],
    ("frequent_skill_sets", NO_FILTER): [
        (["move:Armbar", "position:Guard"], 2, 2, 0.4)
    ],
    ("notes_move_mentions", NO_FILTER): [
        (1, SAT, 1, "Armbar", True),
        (1, SAT, 1, "Choke", False),
    ],
    ("refresh_diff", NO_FILTER): [
        (2, SUN, 1, "changed", False, False, True),
        (3, date(2023, 3, 4), 1, "added", None, None, None),
        (3, APRIL, UNKNOWN, "removed", None, None, None),
    ],
    ("export_changes", NO_FILTER): [(5, 1, 7, 1, 1, 2), (7, 1, None, 0, 3, 0)],
    ("last_updated", NO_FILTER): [
        (1, "2023-05-07 23:59:59 UTC", APRIL, 1),
        (2, "2023-05-08 00:00:00 UTC", SUN, 0),
        (3, None, APRIL, None),
    ],
    ("metric_lookup", "sheet_id != 2 AND metric_name = 'num_class_minutes'"): [
        (1, "2022", "num_class_minutes", "year", "2022", 300),
        (1, "2023", "num_class_minutes", "year", "2023", 330),
        (1, "OVERALL", "num_class_minutes", "overall", "overall", 630),
        (1, "Overall", "num_class_minutes", "overall", "overall", 630),
        (3, "2023", "num_class_minutes", "year", "2023", None),
        (3, "OVERALL", "num_class_minutes", "overall", "overall", None),
        (3, "Overall", "num_class_minutes", "overall", "overall", None),
    ],
    ("skill_rank", "skill_type = 'move' AND dashboard_view = 'Overall'"): [
        (1, "move", "Overall", "Armbar", 3, 1, 1),
        (1, "move", "Overall", "Sweep", 2, 2, 2),
        (2, "move", "Overall", "Choke", 1, 1, 1),
        (2, "move", "Overall", "Sweep", 1, 1, 2),
    ],
    ("check_model_not_null", "NOT passed"): [
        ("int_class_attendance_joined", "class", 2, False),
        ("int_class_attendance_joined", "class_duration", 2, False),
        ("int_class_attendance_joined", "class_type", 2, False),
        ("int_moves_practiced_joined", "move", 1, False),
        ("move_metrics", "move", 2, False),
    ],
    ("check_model_not_null", "model LIKE '%position%'"): [
        *(
            ("int_positions_practiced_joined", column, 0, True)
            for column in ("class_id", "date", "position", "position_id", "year")
        ),
        ("position_metrics", "aggregation_category", 0, True),
        ("position_metrics", "position", 0, True),
    ],
    ("check_foreign_keys", NO_FILTER): [
        ("class_attendance", "class_catalog", None, None, UNKNOWN, 2),
        ("moves_practiced", "class_attendance", 2, MON, 1, 1),
        ("moves_practiced", "class_catalog", None, None, UNKNOWN, 1),
        ("moves_practiced", "move_catalog", None, None, UNKNOWN, 1),
    ],
    ("check_required_columns", "column_name != 'date'"): [
        ("class_attendance", "class_id", 5, 1),
        ("moves_practiced", "class_id", 4, 2),
        ("moves_practiced", "move_id", 4, 2),
        ("positions_practiced", "class_id", 2, 1),
        ("positions_practiced", "position_id", 2, 1),
    ],
    ("check_unmatched_names", NO_FILTER): [
        ("class", None, 1, 1, 5),
        ("move", "sweep", 2, 1, 5),
        ("position", " ", 1, 1, 5),
    ],
    ("check_repeated_catalog_names", NO_FILTER): [
        ("move", "Sweep", [SWEEP, SWEEP_AGAIN], 1, 1, 1)
    ],
    ("check_primary_keys", NO_FILTER): [(4, date(2023, 3, 5), 1, 2, [3, 4])],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)


def round_floats(rows):
    return [
        [round(value, 9) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


@pytest.mark.parametrize(("name", "part"), EXPECTED)
def test_query_matches_hand_computed_values(spark, data_dir, name, part):
    actual_df = discover_queries()[name](spark, data_dir).filter(part)
    assert round_floats(rows_of(actual_df)) == round_floats(EXPECTED[name, part])


@pytest.mark.parametrize(
    ("name", "size"), [("classes_per_month", 10), ("split_month_label", 5)]
)
def test_monthly_chart_requires_only_attendance_table(spark, tmp_path, name, size):
    attendance_only_dir = write_tables(
        tmp_path, {"class_attendance": TABLES["class_attendance"]}
    )
    assert discover_queries()[name](spark, attendance_only_dir).count() == size


def test_row_numbers_are_collected_after_join_on_duplicate_keys(spark, catalogs):
    duplicates_df = validation.repeated_visits(
        small.log(spark, small.LOG * 2), catalogs["class_catalog"]
    )
    plan = duplicates_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "Join Inner" in plan.partition("collect_list")[2] and duplicates_df.count() == 5
    )


def test_infrequent_items_are_pruned_before_itemset_generation(spark):
    # Without pruning, each of these baskets would generate 200 million pairs.
    rare_items = F.sequence(F.col("id") * 20_000 + 1, F.col("id") * 20_000 + 20_000)
    baskets_df = spark.range(3).select(
        F.concat(rare_items, F.lit([-1, -2, -3])).alias("items")
    )
    assert rows_of(
        itemsets.frequent_sets(baskets_df, "items", one_in=2), "items", "num_baskets"
    ) == [
        ([-3, -2], 3),
        ([-3, -2, -1], 3),
        ([-3, -1], 3),
        ([-2, -1], 3),
    ]
