"""Exact shared-session counts for pairs of sheets, without creating a row per co-occurrence.

The counts are the product of the sheet-by-session matrix with its transpose. Sheets are hashed
into blocks, each session becomes one short roster per block, and each task multiplies one *tile*
(a pair of blocks). All co-occurrences of two sheets fall in the same tile, so its counts are final
and can be filtered within the task. The number of blocks scales with both attendance rows and
co-occurrences, which bounds memory and compute per tile and spreads out skewed classes or sheets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

SESSION_KEY = ["class_id", "day"]

_COOCCURRENCES_PER_ROW = 20
_COOCCURRENCES_PER_CHUNK = 2_000_000
_PAIR_SCHEMA = "sheet_id bigint, partner_id bigint, shared_sessions bigint, last_day int, marked boolean"


def count_shared_sessions(
    attendance: DataFrame,
    filter_pairs: Callable[[pd.DataFrame], pd.DataFrame],
    seats_per_tile: int,
) -> DataFrame:
    """Return ``shared_sessions`` and ``last_day`` for pairs of ``sheet_id`` and ``partner_id``.

    ``attendance`` has one row per ``sheet_id`` and session, with a ``marked`` flag for the sheet.
    Pairs of two marked sheets are always returned. Other pairs go through ``filter_pairs`` within
    each tile. ``seats_per_tile`` is the target number of attendance rows per tile.
    """
    headcount = F.col("count").cast("double")
    totals = (
        attendance.groupBy(*SESSION_KEY)
        .count()
        .agg(F.sum(headcount), F.sum(headcount * headcount))
        .first()
    )
    num_cores = attendance.sparkSession.sparkContext.defaultParallelism
    num_blocks = compute_num_blocks(
        *(total or 1 for total in totals), seats_per_tile, num_cores
    )

    block = F.pmod(F.xxhash64("sheet_id"), F.lit(num_blocks))
    rosters = attendance.groupBy(*SESSION_KEY, block).agg(
        F.collect_list(F.struct("sheet_id", "marked"))
    )
    # The self-join sorts and fans out the rosters, so use as many partitions as there are tiles.
    rosters = rosters.repartition(num_blocks**2, *SESSION_KEY)
    members = rosters.toDF(*SESSION_KEY, "row", "members")
    # Force a sort-merge join: Spark cannot estimate roster sizes and might broadcast them.
    tiles = members.join(
        rosters.toDF(*SESSION_KEY, "column", "roster").hint("merge"), SESSION_KEY
    )
    has_partners = (F.size("roster") > 1) | (F.col("members") != F.col("roster"))
    # Tiles are small but compute-heavy, so fix the partition count to prevent coalescing.
    tiles = (
        tiles.where(has_partners)
        .drop("class_id")
        .repartition(num_blocks**2, "row", "column")
    )

    def multiply_tile(tile: pa.Table) -> pa.Table:
        filtered = [
            part
            for p in _count_pairs(tile)
            for part in (p[p.marked], filter_pairs(p[~p.marked]))
        ]
        return pa.Table.from_pandas(pd.concat(filtered), preserve_index=False)

    return tiles.groupBy("row", "column").applyInArrow(multiply_tile, _PAIR_SCHEMA)


def compute_num_blocks(
    num_rows: float, num_cooccurrences: float, seats_per_tile: int, num_cores: int
) -> int:
    """Return a block count that bounds rows and co-occurrences per tile and uses all cores."""
    cooccurrence_blocks = math.sqrt(num_cooccurrences / seats_per_tile)
    # With b blocks, a session of n sheets adds about min(n / b, n * n / b / b) entries to a tile.
    memory_blocks = min(num_rows / seats_per_tile, cooccurrence_blocks)
    compute_blocks = cooccurrence_blocks / math.sqrt(_COOCCURRENCES_PER_ROW)
    return math.ceil(
        max(
            memory_blocks,
            compute_blocks,
            min(math.sqrt(num_cores), cooccurrence_blocks),
        )
    )


def _count_pairs(tile: pa.Table) -> Iterator[pd.DataFrame]:
    """Yield the tile's shared-session counts, one chunk of sheets at a time."""
    members, rosters = (tile[name].combine_chunks() for name in ("members", "roster"))
    days = tile["day"].to_numpy()
    (sheets, sheet_codes), (partners, partner_codes) = _factorize_sheets(
        members
    ), _factorize_sheets(rosters)
    roster_sizes = rosters.value_lengths().to_numpy().astype(np.int64)
    roster_offsets = np.cumsum(roster_sizes) - roster_sizes

    # Sort visits by sheet and compute each visit's offset into the flattened co-occurrences.
    order = np.argsort(sheet_codes)
    sheet_codes = sheet_codes[order]
    session_idx = members.value_parent_indices().to_numpy()[order]
    fanout = roster_sizes[session_idx]
    visit_offsets = np.cumsum(fanout) - fanout
    sheet_offsets = np.searchsorted(sheet_codes, np.arange(len(sheets)))

    _, chunk_first_sheets = np.unique(
        visit_offsets[sheet_offsets] // _COOCCURRENCES_PER_CHUNK, return_index=True
    )
    for start, end in pairwise([*sheet_offsets[chunk_first_sheets], len(sheet_codes)]):
        visit_idx = np.repeat(np.arange(start, end), fanout[start:end])
        roster_pos = (
            np.arange(len(visit_idx)) + visit_offsets[start] - visit_offsets[visit_idx]
        )
        chunk_partner_codes = partner_codes[
            roster_offsets[session_idx[visit_idx]] + roster_pos
        ]
        pair_codes, pairs = pd.factorize(
            sheet_codes[visit_idx] * len(partners) + chunk_partner_codes
        )

        left = sheets[pairs // len(partners)]
        right = partners[pairs % len(partners)]
        last_day = np.full(len(pairs), days.min())
        np.maximum.at(last_day, pair_codes, days[session_idx[visit_idx]])
        pair_counts = {
            "sheet_id": left.sheet_id,
            "partner_id": right.sheet_id,
            "shared_sessions": np.bincount(pair_codes),
            "last_day": last_day,
            "marked": left.marked & right.marked,
        }
        yield pd.DataFrame(pair_counts)[left.sheet_id != right.sheet_id]


def _factorize_sheets(rosters: pa.ListArray) -> tuple[np.recarray, np.ndarray]:
    """Return the distinct sheets in ``rosters`` and each roster entry's index into them."""
    columns = [
        column.to_numpy(zero_copy_only=False) for column in rosters.flatten().flatten()
    ]
    _, first_idx, codes = np.unique(columns[0], return_index=True, return_inverse=True)
    distinct = [column[first_idx] for column in columns]
    return np.rec.fromarrays(distinct, names=rosters.type.value_type.names), codes
