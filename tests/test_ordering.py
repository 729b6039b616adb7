import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matledger.jobs.upkeep import SAMPLED_SHEETS, copy_sample
from matledger.operators.ordering import add_lead_and_ordinal, add_row_numbers
from matledger.operators.ranking import (
    filter_top_ranked,
    filter_top_ranked_in_large_groups,
)
from matledger.operators.sampling import sample_sheets
from matledger.schemas import FACT_TABLES
from matledger.sources.tables import open_tables
from tests.comparing import connect, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one dominant group, which must span several range partitions."""
    group = F.when(F.col("id") % 4 > 0, 5).otherwise(F.col("id") % 11)
    return spark.range(2000).select(
        "id", group.alias("group"), (F.hash("id") % 40).alias("value")
    )


def test_add_row_numbers_matches_global_row_number(skewed):
    order_cols = ["group", "value", "id"]
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.orderBy(*order_cols)) + 2**40 - 1
    )
    assert rows_of(add_row_numbers(skewed, order_cols, "n", start=2**40)) == rows_of(
        expected_df
    )


def test_add_lead_and_ordinal_matches_partitioned_window(skewed):
    condition = F.col("value") > 25
    window = Window.partitionBy("group").orderBy("value", "id")
    expected_df = skewed.select(
        "*", F.lead("id").over(window), F.count_if(condition).over(window)
    )
    assert rows_of(
        add_lead_and_ordinal(skewed, "group", ["value", "id"], "id", condition)
    ) == rows_of(expected_df)


def test_ranking_distinct_values_matches_ranking_rows(skewed):
    by_values_df = filter_top_ranked_in_large_groups(skewed, ["group"], "value", 10)
    by_rows_df = filter_top_ranked(skewed, ["group"], "value", 10)
    assert rows_of(by_values_df, "id", "rank") == rows_of(by_rows_df, "id", "rank")


def test_stratified_sample_copies_ten_percent_of_sheets_per_year(
    spark, usual_dir, warehouse
):
    tables = open_tables(spark, usual_dir)
    copy_sample(warehouse, tables, seed=3)
    snapshot = warehouse.snapshot()
    sampled = rows_of(snapshot[SAMPLED_SHEETS])

    first_year_sql = (
        "SELECT sheet_id, year(min(date))::VARCHAR FROM class_attendance GROUP BY 1"
    )
    first_year = dict(connect(usual_dir).sql(first_year_sql).fetchall())
    stratum_sizes = Counter(first_year.values())
    sample_sizes = Counter(year for _, year, _ in sampled)
    assert sample_sizes == {
        year: math.ceil(size / 10) for year, size in stratum_sizes.items()
    }
    for sheet, year, weight in sampled:
        assert (year, weight) == (
            first_year[sheet],
            stratum_sizes[year] / sample_sizes[year],
        )
    is_sampled = F.col("sheet_id").isin([sheet for sheet, *_ in sampled])
    for table in FACT_TABLES:
        assert rows_of(snapshot[table]) == rows_of(tables[table].filter(is_sampled))

    repartitioned_df = tables["class_attendance"].repartition(5, "date")
    assert rows_of(sample_sheets(repartitioned_df, seed=3)) == sampled
    assert rows_of(sample_sheets(repartitioned_df, seed=4)) != sampled
