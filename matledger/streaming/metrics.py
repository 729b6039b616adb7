"""Streaming marts, rankings and alerts over attendance and practice data."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import periods_for_date
from matledger.operators.log import clean_cells
from matledger.operators.marts import TIMES_PRACTICED_METRIC, roll_up_months
from matledger.operators.models import select_class_details, select_skill_names
from matledger.operators.ranking import TOP_CHART_RANK_LIMIT, filter_top_ranked
from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.schemas import MOVE, PERIOD_COLUMNS, SHEET_KEY
from matledger.sources.keyed import KeyedTable
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Transaction, Snapshot
from matledger.streaming.publishing import StreamJob

CLASS_YEARS = KeyedTable("class_years", ("sheet_id", "class", "year"))
LIVE_MART = KeyedTable(
    "live_attendance_metrics", ("sheet_id", "metric_name", *PERIOD_COLUMNS)
)
TOP_MOVES = "top_moves"
LAST_CLASSES = KeyedTable("last_classes", SHEET_KEY)
ALERTS = KeyedTable("layoff_alerts", ("sheet_id", "last_class_date"))
LAYOFF_DAYS = 21

_LATEST_DAY_KEY = "layoff_alerts.newest_day"


def attendance_metrics(log: DataFrame, classes: DataFrame) -> StreamJob:
    """Build a job that maintains each athlete's attendance mart, counting duplicate visits once.

    State is a bitmap of days per sheet, class and year, which deduplicates before the shuffle.
    Classes are joined per micro-batch, because a streaming join cannot split a skewed key.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "class-years")
        CLASS_YEARS.upsert(txn, batch_df)
        affected_sheets = aggregate_for_skew_join(batch_df, SHEET_KEY).select(
            *SHEET_KEY
        )
        monthly_totals = _monthly_totals(
            CLASS_YEARS.read(txn, matching=affected_sheets), classes
        )
        LIVE_MART.upsert(txn, roll_up_months(monthly_totals, SHEET_KEY))

    cleaned_log = clean_cells(log).dropna(subset=["date", "class"])
    day_bits = cleaned_log.withColumns(
        {"month": F.month("date"), "bit": F.expr("shiftleft(1L, day(date))")}
    )
    month_bitmaps = (
        F.bit_or(F.when(F.col("month") == month, F.col("bit")))
        for month in range(1, 13)
    )
    by_class_year = day_bits.groupBy("sheet_id", "class", F.year("date").alias("year"))
    visit_counts = by_class_year.agg(
        F.array(*map(F.bit_count, month_bitmaps)).alias("visits_by_month")
    )
    return StreamJob(
        "attendance_metrics",
        visit_counts,
        apply_batch,
        LIVE_MART.read,
        output_mode="update",
    )


def top_moves(
    moves: DataFrame, catalog: DataFrame, top_n: int = TOP_CHART_RANK_LIMIT
) -> StreamJob:
    """Build a job that ranks moves by month, year and all time. State is a count per move and month."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        enriched_df = materialize(batch_df, "move-months").join(
            select_skill_names(catalog, MOVE), MOVE.id_column
        )
        by_period = enriched_df.select(
            "*", F.inline(periods_for_date("month"))
        ).groupBy(*PERIOD_COLUMNS, "move")
        counts = by_period.agg(F.sum("count").alias(TIMES_PRACTICED_METRIC))
        txn.replace(
            TOP_MOVES,
            filter_top_ranked(counts, PERIOD_COLUMNS, TIMES_PRACTICED_METRIC, top_n),
        )

    monthly_counts = moves.groupBy(
        MOVE.id_column, F.trunc("date", "month").alias("month")
    ).count()
    return StreamJob(
        "top_moves",
        monthly_counts,
        apply_batch,
        itemgetter(TOP_MOVES),
        output_mode="complete",
    )


def layoff_alerts(attendance: DataFrame) -> StreamJob:
    """Build a job that stores an alert as soon as an absence exceeds three weeks.

    State is each sheet's set of attendance dates. A sheet's alerts are recomputed whenever it
    receives a row, so late data can split or retract them. Other sheets are checked only when a
    batch advances the latest date.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "changed-sheets")
        previous_latest_day = txn.properties.get(_LATEST_DAY_KEY)
        latest_day_expr = F.greatest(
            F.max(F.unix_date("last_class_date")), F.lit(previous_latest_day)
        )
        latest_day = txn.properties[_LATEST_DAY_KEY] = batch_df.agg(
            latest_day_expr
        ).first()[0]
        last_classes = batch_df.select("sheet_id", "last_class_date")
        LAST_CLASSES.upsert(txn, last_classes)
        if previous_latest_day not in (None, latest_day):
            previously_active = LAST_CLASSES.read(txn).filter(
                ~_is_overdue(previous_latest_day)
            )
            last_classes = union_by_name(
                [last_classes, previously_active.join(batch_df, "sheet_id", "anti")]
            )
        closed_alerts = batch_df.select("sheet_id", F.inline("ended"))
        ALERTS.create(txn, closed_alerts.schema)
        alerts = union_by_name(
            [closed_alerts, last_classes.filter(_is_overdue(latest_day))],
            fill_missing=True,
        )
        ALERTS.exchange(
            txn, ALERTS.read(txn, matching=batch_df.select("sheet_id")), alerts
        )

    def build_gap(day: Column, index: Column) -> Column:
        return F.struct(
            day.alias("last_class_date"), F.get("days", index + 1).alias("returned_on")
        )

    def is_layoff(gap: Column) -> Column:
        return F.date_diff(gap["returned_on"], gap["last_class_date"]) > LAYOFF_DAYS

    days_by_sheet = attendance.groupBy("sheet_id").agg(
        F.sort_array(F.collect_set("date")).alias("days")
    )
    sheet_updates = days_by_sheet.select(
        "sheet_id",
        F.array_max("days").alias("last_class_date"),
        F.filter(F.transform("days", build_gap), is_layoff).alias("ended"),
    )
    return StreamJob(
        "layoff_alerts", sheet_updates, apply_batch, _read_alerts, output_mode="update"
    )


def _monthly_totals(class_years: DataFrame, classes: DataFrame) -> DataFrame:
    enriched_df = class_years.join(select_class_details(classes), "class")
    return (
        enriched_df.select(
            "*", F.posexplode("visits_by_month").alias("month", "visits")
        )
        .filter(F.col("visits") > 0)
        .groupBy("sheet_id", (F.col("year") * 12 + F.col("month")).alias("month_index"))
        .agg(
            F.sum("visits").alias("num_classes"),
            F.sum(F.col("class_duration").cast("bigint") * F.col("visits")).alias(
                "minutes"
            ),
        )
    )


def _is_overdue(unix_day: int | None) -> Column:
    return F.lit(unix_day) - F.unix_date("last_class_date") > LAYOFF_DAYS


def _read_alerts(snapshot: Snapshot) -> DataFrame:
    """Read the alerts and add ``days_away``, measured up to the latest date seen for open alerts."""
    end_day = F.coalesce(
        F.unix_date("returned_on"), F.lit(snapshot.properties[_LATEST_DAY_KEY])
    )
    return ALERTS.read(snapshot).withColumn(
        "days_away", end_day - F.unix_date("last_class_date")
    )
