"""Move recommendations from a random walk on the athlete-move graph (Cooper et al., 2014).

The walk goes from one of an athlete's moves to another athlete who practices it, then to one of
that athlete's moves. A move's score is its probability of being reached, discounted by its
popularity. The model is a sparse table of move pairs that share an athlete, and covers every move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matledger.operators.ordering import add_row_numbers
from matledger.operators.ranking import get_first_n_per_group
from matledger.operators.skew import broadcast_if_small
from matledger.sources.scratch import materialize

# The score penalty and the minimum score, both as fractions of a move's popularity.
_DISCOUNT, _FLOOR = 0.9, 0.01


def recommend_moves(practice_df: DataFrame, count: int = 5) -> DataFrame:
    """Return each sheet's top ``count`` moves that others have practiced and it has not."""
    weights_df = practice_df.groupBy("sheet_id", "move").agg(
        F.log1p(F.count("*")).alias("weight")
    )
    sheet_window = Window.partitionBy("sheet_id")
    totals = {
        "total": F.sum("weight").over(sheet_window),
        "num_moves": F.count("*").over(sheet_window),
    }
    weights_df = materialize(weights_df.withColumns(totals), "practice")
    moves_df = broadcast_if_small(_rank_by_popularity(weights_df), "moves")
    practiced_df = materialize(
        weights_df.join(moves_df, "move").drop("move", "popularity"), "known-moves"
    )

    # Partition by sheet so that the join's fan-out is aggregated again within the same task.
    partitioned_df = practiced_df.repartition(
        _get_shuffle_partitions(practiced_df), "sheet_id"
    )
    walks_df = partitioned_df.join(
        broadcast_if_small(
            _compute_transition_probabilities(partitioned_df), "move-transitions"
        ),
        "number",
    )
    reached_df = walks_df.select(
        "sheet_id", "target", F.col("weight") / F.col("total") * F.col("chance")
    )
    # Among the moves that no walk reaches, only the most popular can rank in the top `count`.
    most_popular = F.explode(F.sequence(F.lit(0), F.col("num_moves") + count - 1))
    sheets_df = partitioned_df.select("sheet_id", "num_moves").distinct()
    candidates_df = reached_df.union(
        sheets_df.select("sheet_id", most_popular, F.lit(0.0))
    )
    probabilities = candidates_df.toDF("sheet_id", "number", "chance").groupBy(
        "sheet_id", "number"
    )
    probabilities = probabilities.agg(F.sum("chance").alias("chance"))
    unseen_df = probabilities.join(practiced_df, ["sheet_id", "number"], "anti")

    popularity = F.col("popularity")
    score = F.greatest(F.col("chance") - _DISCOUNT * popularity, _FLOOR * popularity)
    scored_df = unseen_df.join(moves_df, "number").withColumn("score", score)
    top_df = get_first_n_per_group(
        scored_df, ["sheet_id"], [F.desc("score"), "number"], count, "rank"
    )
    return top_df.select("sheet_id", "rank", "move", "score")


def _rank_by_popularity(weights_df: DataFrame) -> DataFrame:
    """Return each move's ``popularity`` (share of walks ending on it) and rank as ``number``."""
    walk_weight = F.sum(F.col("weight") * F.col("total"))
    moves_df = weights_df.groupBy("move").agg(
        (-walk_weight / weights_df.agg(walk_weight).first()[0]).alias("rarity")
    )
    ranked_df = add_row_numbers(moves_df, ["rarity", "move"], column="number", start=0)
    return ranked_df.select("move", "number", (-F.col("rarity")).alias("popularity"))


def _compute_transition_probabilities(practiced_df: DataFrame) -> DataFrame:
    """Compute the transition probability (``chance``) from move ``number`` to move ``target``."""
    targets_df = practiced_df.select("sheet_id", "number", "weight").toDF(
        "sheet_id", "target", "target_weight"
    )
    by_pair = practiced_df.join(targets_df.hint("merge"), "sheet_id").groupBy(
        "number", "target"
    )
    walks_df = by_pair.agg(
        F.sum(F.col("weight") * F.col("target_weight")).alias("walks")
    )
    probability = F.col("walks") / F.sum("walks").over(Window.partitionBy("number"))
    return walks_df.select("number", "target", probability.alias("chance"))


def _get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which AQE would reduce for a small input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
