"""Anomaly detection for sheets that may be shared, copied or fabricated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import utc_date
from matledger.operators.log import clean_cells
from matledger.operators.models import select_class_details
from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.operators.validation import find_cell_errors
from matledger.schemas import CELL_COLUMNS, MOVE, ONLINE, POSITION, Tables
from matledger.sources.scratch import materialize

# Each signal is the fraction of a sheet's rows that meet a condition.
SIGNALS = (
    "crowded_days",  # third or later class of the day
    "gym_hopping",  # on a day with classes at multiple gyms
    "copied_rows",  # has notes and exactly duplicates a row in another sheet
    "repeated_slots",  # same slot values as another row in the same sheet
    "entered_early",  # entered more than a day before the class
    "faulty_rows",  # has an invalid date or an unknown name
)

# Pseudo-count of average rows added to each sheet, so small sheets are not outliers by chance.
_SMOOTHING_ROWS = 10
_MIN_STDDEV = 0.01


def score_sheets(log_df: DataFrame, catalogs: Tables) -> DataFrame:
    """Return each sheet's signal rates, anomaly ``score`` and top contributor, ``main_signal``.

    The score is the L2 norm of the sheet's positive z-scores, so a sheet that is at or below
    average on every signal scores zero.
    """
    counts_df = materialize(_count_signals(log_df, catalogs), "sheet-signals")
    baseline_rates = counts_df.agg(
        *((F.sum(s) / F.sum("num_rows")).alias(s) for s in SIGNALS)
    ).first()
    excess_rates = {
        signal: (F.col(signal) - F.col("num_rows") * F.lit(baseline_rates[signal]))
        / (F.col("num_rows") + _SMOOTHING_ROWS)
        for signal in SIGNALS
    }
    stddevs = counts_df.agg(
        *(F.stddev_pop(excess_rates[s]).alias(s) for s in SIGNALS)
    ).first()

    def clipped_z_score(signal: str) -> Column:
        return F.greatest(
            excess_rates[signal] / max(stddevs[signal] or 0, _MIN_STDDEV), F.lit(0.0)
        )

    top_signal = F.greatest(
        *(
            F.struct(clipped_z_score(s).alias("size"), F.lit(s).alias("signal"))
            for s in SIGNALS
        )
    )
    return counts_df.select(
        "sheet_id",
        "num_rows",
        *((F.col(signal) / F.col("num_rows")).alias(signal) for signal in SIGNALS),
        F.sqrt(sum(F.pow(clipped_z_score(signal), 2) for signal in SIGNALS)).alias(
            "score"
        ),
        F.when(top_signal["size"] > 0, top_signal["signal"]).alias("main_signal"),
    )


def _count_signals(log_df: DataFrame, catalogs: Tables) -> DataFrame:
    cleaned_df = clean_cells(log_df)
    errors_by_sheet = find_cell_errors(
        log_df, catalogs, ["sheet_id", "row_no"]
    ).groupBy("sheet_id")
    signal_dfs = [
        _compute_daily_signals(cleaned_df, catalogs["class_catalog"]),
        _find_copied_rows(cleaned_df),
        _count_repeated_slots(cleaned_df),
        errors_by_sheet.agg(F.count_distinct("row_no").alias("faulty_rows")),
    ]
    sums = (
        F.zeroifnull(F.sum(column)).alias(column) for column in ("num_rows", *SIGNALS)
    )
    return union_by_name(signal_dfs, fill_missing=True).groupBy("sheet_id").agg(*sums)


def _compute_daily_signals(log_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    location = F.min_by("location", "class_id")
    gym_hash = F.when(location != ONLINE, F.xxhash64(location)).alias("gym")
    gyms_df = aggregate_for_skew_join(
        select_class_details(classes_df), ["class"], gym_hash
    ).select("class", "gym")
    by_day = log_df.join(gyms_df, "class", "left").groupBy("sheet_id", "date")
    return by_day.agg(
        F.count("*").alias("num_rows"),
        F.greatest(F.count("date") - 2, F.lit(0)).alias("crowded_days"),
        F.when(F.min("gym") != F.max("gym"), F.count("date")).alias("gym_hopping"),
        F.count_if(F.date_diff("date", utc_date("entered_at")) > 1).alias(
            "entered_early"
        ),
    )


def _find_copied_rows(log_df: DataFrame) -> DataFrame:
    with_notes_df = log_df.filter(F.col("notes").isNotNull())
    fingerprints = with_notes_df.groupBy(
        _hash_cells(CELL_COLUMNS).alias("fingerprint"), "sheet_id"
    )
    fingerprints = fingerprints.agg(F.count("*").alias("copied_rows"))
    duplicates_df = aggregate_for_skew_join(fingerprints, ["fingerprint"]).filter(
        F.col("num_rows") > 1
    )
    return fingerprints.join(duplicates_df, "fingerprint", "semi")


def _count_repeated_slots(log_df: DataFrame) -> DataFrame:
    slot_cols = (*POSITION.slots, *MOVE.slots)
    by_sheet = log_df.dropna("all", subset=slot_cols).groupBy("sheet_id")
    num_duplicates = F.count("*") - F.count_distinct(_hash_cells(slot_cols))
    return by_sheet.agg(num_duplicates.alias("repeated_slots"))


def _hash_cells(columns: Sequence[str]) -> Column:
    """Hash the columns by position. Nulls are coalesced because ``xxhash64`` would skip them."""
    return F.xxhash64(
        *(F.coalesce(F.col(column).cast("string"), F.lit("")) for column in columns)
    )
