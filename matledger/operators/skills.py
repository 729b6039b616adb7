"""Skill analytics: ranking trends, move type mix, overdue skills and co-occurrence.

Skills are identified by catalog name, and rows with unknown ids are ignored. Every set collected
here holds distinct names, so its size is bounded by the catalogs rather than by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matledger.functions.text import whole_phrase_pattern, words
from matledger.operators.itemsets import frequent_sets
from matledger.operators.marts import TIMES_PRACTICED_METRIC, build_skill_marts
from matledger.operators.models import encode_skills, build_skill_code_lookup
from matledger.operators.ranking import rank_within
from matledger.operators.reports import VIEW, skill_counts
from matledger.operators.sizing import repartition_by_keys, task_count
from matledger.operators.stacking import union_by_name
from matledger.schemas import MOVE, POSITION, SHEET_KEY, VISIT_KEY, SkillKind, Tables


def compute_rank_changes(tables: Tables) -> DataFrame:
    """Compute each skill's yearly share and rank, and its year-over-year rank change."""
    counts = skill_counts(build_skill_marts(tables, by=())).withColumnRenamed(
        VIEW, "year"
    )
    year = F.col("year").try_cast("int")
    rank_keys = ["skill_type", "year"]
    share = F.col(TIMES_PRACTICED_METRIC) / F.sum(TIMES_PRACTICED_METRIC).over(
        Window.partitionBy(*rank_keys)
    )
    with_share = counts.filter(year.isNotNull()).withColumn("share", share)
    prev_year_window = (
        Window.partitionBy("skill_type", "skill").orderBy(year).rangeBetween(-1, -1)
    )
    return (
        rank_within(with_share, rank_keys, TIMES_PRACTICED_METRIC)
        .withColumn("previous_rank", F.max("rank").over(prev_year_window))
        .withColumn("places_gained", F.col("previous_rank") - F.col("rank"))
    )


def count_practiced_types(tables: Tables) -> DataFrame:
    """Count fact rows and distinct move names per sheet and practiced ``move_type``."""
    moves = tables[MOVE.catalog].select(F.col("id").alias("move_id"), "type", "name")
    move_counts = (
        tables[MOVE.fact].groupBy("sheet_id", "move_id").count().join(moves, "move_id")
    )
    return move_counts.groupBy("sheet_id", F.col("type").alias("move_type")).agg(
        F.sum("count").alias(TIMES_PRACTICED_METRIC),
        F.count_distinct("name").alias("num_moves"),
    )


def compute_type_mix(tables: Tables) -> DataFrame:
    """Compute each sheet's share and coverage of every move type, including unpracticed ones."""
    type_sizes = (
        tables[MOVE.catalog]
        .groupBy("type")
        .agg(F.count_distinct("name").alias("listed"))
    )
    # Safe to collect: one entry per move type, which the result repeats for every sheet anyway.
    all_types = type_sizes.agg(F.collect_list(F.struct("type", "listed"))).scalar()
    map_entry = F.struct("move_type", F.struct(TIMES_PRACTICED_METRIC, "num_moves"))
    sheets = (
        count_practiced_types(tables)
        .groupBy("sheet_id")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("practiced"),
            F.sum(TIMES_PRACTICED_METRIC).alias("total"),
        )
    )
    type_stats = F.col("practiced")[F.col("type")]
    times_practiced = F.zeroifnull(type_stats[TIMES_PRACTICED_METRIC])
    num_moves = F.zeroifnull(type_stats["num_moves"])
    sheet_types = sheets.withColumn("types", all_types).select("*", F.inline("types"))
    return sheet_types.select(
        "sheet_id",
        F.col("type").alias("move_type"),
        times_practiced.alias(TIMES_PRACTICED_METRIC),
        (times_practiced / F.col("total")).alias("share"),
        num_moves.alias("num_moves"),
        (num_moves / F.col("listed")).alias("coverage"),
    )


def find_skills_due_for_review(
    tables: Tables, min_days: int = 3, idle_days: int = 90
) -> DataFrame:
    """Find skills practiced on ``min_days`` or more days but idle for over ``idle_days``.

    Idle time is measured up to the sheet's last class. Skills and attendance days are unioned into
    one timeline per sheet, where a running sum counts the classes since each skill was last
    practiced. This avoids a range join between skills and days.
    """
    practiced = encode_skills(tables)
    attendance = tables["class_attendance"]
    num_tasks = task_count(practiced, attendance)
    # Count distinct days with bitmaps, 64 days per row, to keep the aggregation state small.
    day_bit = F.expr("shiftleft(1L, unix_date(date) & 63)")
    frequent_skills = (
        repartition_by_keys(practiced, ["sheet_id", "code"], num_tasks)
        .groupBy("sheet_id", "code", F.shiftright(F.unix_date("date"), 6))
        .agg(F.bit_or(day_bit).alias("days"), F.max("date").alias("date"))
        .groupBy("sheet_id", "code")
        .agg(
            F.sum(F.bit_count("days")).alias("days_practiced"),
            F.max("date").alias("date"),
        )
        .filter(F.col("days_practiced") >= min_days)
        .join(build_skill_code_lookup(tables), "code")
    )
    daily_classes = attendance.groupBy("sheet_id", "date").count()
    is_attendance_row = F.col("count").isNotNull()
    newest_first = Window.partitionBy("sheet_id").orderBy(
        F.desc("date"), F.asc_nulls_first("count")
    )
    last_class_date = F.max(F.when(is_attendance_row, F.col("date"))).over(newest_first)
    timeline = repartition_by_keys(
        union_by_name([frequent_skills, daily_classes], fill_missing=True),
        SHEET_KEY,
        num_tasks,
    ).select(
        "sheet_id",
        "skill_type",
        "skill",
        "days_practiced",
        F.col("date").alias("last_practiced"),
        F.date_diff(last_class_date, "date").alias("days_since"),
        F.sum("count").over(newest_first).alias("classes_since"),
    )
    return timeline.filter(
        F.col("skill").isNotNull() & (F.col("days_since") > idle_days)
    )


def compute_position_move_affinity(tables: Tables) -> DataFrame:
    """Compute confidence and lift of each move given each position, over visits that have both.

    A null wildcard is appended to both sets of every visit, so a single aggregation yields the
    pair counts, both marginal counts and the grand total.
    """

    def collect_codes(kind: SkillKind) -> Column:
        codes = F.collect_set(F.when(F.col("skill_type") == kind.name, F.col("code")))
        return F.array_append(codes, F.lit(None).cast("bigint")).alias(kind.name)

    visits = (
        encode_skills(tables)
        .groupBy(*VISIT_KEY)
        .agg(collect_codes(POSITION), collect_codes(MOVE))
    )
    counts = (
        visits.filter((F.size("position") > 1) & (F.size("move") > 1))
        .withColumn("position", F.explode("position"))
        .withColumn("move", F.explode("move"))
        .groupBy("position", "move")
        .agg(F.count("*").alias("num_visits"))
    )
    position_window = Window.partitionBy("position")
    move_window = Window.partitionBy("move")
    confidence = F.col("num_visits") / F.max("num_visits").over(position_window)
    move_support = F.col("with_move") / F.max("with_move").over(position_window)
    metrics = (
        counts.withColumn("with_move", F.max("num_visits").over(move_window))
        .withColumns({"confidence": confidence, "lift": confidence / move_support})
        .drop("with_move")
    )
    return _decode_skills(metrics, build_skill_code_lookup(tables), "position", "move")


def transitions(tables: Tables) -> DataFrame:
    """Compute move transition counts and probabilities between a sheet's successive training days."""
    daily_moves = encode_skills(tables, [MOVE]).groupBy("sheet_id", "date")
    daily_moves = daily_moves.agg(F.collect_set("code").alias("moves"))
    daily_moves = repartition_by_keys(daily_moves, SHEET_KEY, task_count(daily_moves))
    next_moves = F.lead("moves").over(Window.partitionBy("sheet_id").orderBy("date"))
    pairs = (
        daily_moves.withColumn("next_moves", next_moves)
        .withColumn("from_move", F.explode("moves"))
        .withColumn("to_move", F.explode("next_moves"))
    )
    # Rows are still partitioned by sheet after the window, so the first count needs no shuffle.
    counts = (
        pairs.groupBy("sheet_id", "from_move", "to_move")
        .count()
        .groupBy("from_move", "to_move")
        .agg(F.sum("count").alias("num_transitions"), F.count("*").alias("num_sheets"))
    )
    total_outgoing = F.sum("num_transitions").over(Window.partitionBy("from_move"))
    with_probability = counts.withColumn(
        "probability", F.col("num_transitions") / total_outgoing
    )
    return _decode_skills(
        with_probability,
        build_skill_code_lookup(tables, [MOVE]),
        "from_move",
        "to_move",
    )


def find_frequent_skill_sets(tables: Tables, inverse_min_support: int) -> DataFrame:
    """Find itemsets of two or more ``skills`` in at least ``1 / inverse_min_support`` of visits."""
    baskets = (
        encode_skills(tables)
        .groupBy(*VISIT_KEY)
        .agg(F.collect_set("code").alias("codes"))
    )
    items = frequent_sets(baskets, "codes", inverse_min_support).withColumn(
        "code", F.explode("items")
    )
    return (
        items.join(build_skill_code_lookup(tables), "code")
        .groupBy("items", F.col("num_baskets").alias("num_visits"), "support")
        .agg(F.sort_array(F.collect_list("label")).alias("skills"))
        .select("skills", F.size("skills").alias("num_skills"), "num_visits", "support")
    )


def find_move_mentions(tables: Tables) -> DataFrame:
    """Find whole-word move mentions in each visit's notes, and flag those also logged in a slot.

    A note can only mention a name if it contains the name's first word, so that word serves as an
    equi-join key. Every note also gets an empty token, to match names without letters.
    """
    move_names = build_skill_code_lookup(tables, [MOVE]).filter(F.col("skill") != "")
    move_names = move_names.select(
        "code",
        F.col("skill").alias("move"),
        F.lower("skill").alias("phrase"),
        F.coalesce(F.get(words(F.col("skill")), 0), F.lit("")).alias("word"),
        whole_phrase_pattern(F.lower("skill")).alias("pattern"),
    )
    tokens = F.array_append(words(F.col("notes")), "")
    notes = tables["class_attendance"].filter(F.col("notes").isNotNull())
    mentions = (
        notes.withColumn("text", F.lower("notes"))
        .withColumn("word", F.explode(tokens))
        .join(move_names, "word")
        .filter(
            F.when(
                F.contains("text", "phrase"), F.regexp_like("text", F.col("pattern"))
            )
        )
    )
    join_keys = [*VISIT_KEY, "code"]
    logged_moves = (
        encode_skills(tables, [MOVE])
        .select(join_keys)
        .distinct()
        .withColumn("logged", F.lit(True))
    )
    return (
        mentions.join(logged_moves, join_keys, "left")
        .select(*VISIT_KEY, "move", "logged")
        .fillna(False, ["logged"])
    )


def _decode_skills(df: DataFrame, code_lookup: DataFrame, *columns: str) -> DataFrame:
    """Replace the codes in ``columns`` with skill names, dropping rows with a null code."""
    decoded = df
    for column in columns:
        names = code_lookup.select("code", F.col("skill").alias(column))
        decoded = (
            decoded.withColumnRenamed(column, "code").join(names, "code").drop("code")
        )
    return decoded.select(df.columns)
