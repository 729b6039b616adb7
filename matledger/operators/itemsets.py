"""Frequent itemset mining with the level-wise Apriori algorithm (Agrawal and Srikant, 1994).

Each level is one scan with map-side aggregation. Unlike parallel FP-growth, no task collects all
baskets for one item, so even an item that appears in a third of all baskets causes no skew.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.sources.scratch import materialize


def frequent_sets(
    baskets: DataFrame, items_col: str, one_in: int, min_baskets: int = 2
) -> DataFrame:
    """Find itemsets of two or more items with a support of at least ``1 / one_in``.

    Each itemset must also appear in at least ``min_baskets`` baskets. ``items_col`` is an array of
    distinct items. Returns the sorted ``items``, their ``num_baskets`` and their ``support``.
    """
    baskets_with_id = baskets.select(F.monotonically_increasing_id(), items_col).toDF(
        "number", "basket"
    )
    baskets = materialize(baskets_with_id, "baskets")
    total_baskets = baskets.count()
    min_count = max(min_baskets, -(-total_baskets // one_in))

    prefixes = materialize(_drop_infrequent_items(baskets, min_count), "pruned-baskets")
    prefixes = prefixes.select("*", F.posexplode("basket").alias("last", "item1"))
    can_extend = F.col("last") < F.size("basket") - 1
    levels = []
    for size in count(2):
        item_cols = [f"item{i}" for i in range(1, size + 1)]
        remaining_positions = F.sequence(F.col("last") + 1, F.size("basket") - 1)
        candidates = (
            prefixes.filter(can_extend)
            .withColumn("last", F.explode(remaining_positions))
            .withColumn(item_cols[-1], F.col("basket")[F.col("last")])
        )
        counts = candidates.groupBy(*item_cols).agg(
            F.sum("copies").alias("num_baskets")
        )
        frequent = materialize(
            counts.filter(F.col("num_baskets") >= min_count), "frequent-sets"
        )
        levels.append(
            frequent.select(F.array(*item_cols).alias("items"), "num_baskets")
        )
        # Apriori property: a frequent itemset at the next level needs size + 1 frequent subsets.
        if frequent.count() <= size:
            break
        prefixes = materialize(
            candidates.filter(can_extend).join(frequent, item_cols, "semi"), "survivors"
        )
    return union_by_name(levels).withColumn(
        "support", F.col("num_baskets") / total_baskets
    )


def _drop_infrequent_items(baskets: DataFrame, min_count: int) -> DataFrame:
    """Drop infrequent items and return each distinct sorted ``basket`` with its ``copies`` count."""
    items = baskets.select("number", F.explode("basket").alias("item"))
    frequent = aggregate_for_skew_join(items, ["item"]).filter(
        F.col("num_rows") >= min_count
    )
    by_basket = items.join(frequent, "item", "semi").groupBy("number")
    pruned = by_basket.agg(F.sort_array(F.collect_list("item")).alias("basket"))
    return pruned.groupBy("basket").agg(F.count("*").alias("copies"))
