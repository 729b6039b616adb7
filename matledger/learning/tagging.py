"""Imputation of missing log values with naive Bayes trained on earlier visits."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.functions.text import words
from matledger.operators.models import encode_skills
from matledger.schemas import MOVE, POSITION, VISIT_KEY, SkillKind, Tables
from matledger.sources.scratch import materialize

# Use enough buckets to keep hash collisions between terms rare.
_MIN_BUCKETS, _BUCKETS_PER_TERM = 2**15, 8
# Total pseudo-count across all buckets, used or not. Add-one smoothing would swamp rare classes.
_SMOOTHING_TERMS = 330


def impute_positions(tables: Tables, cutoff: date) -> DataFrame:
    """Predict the main position of each visit on or after ``cutoff`` from its moves."""
    moves_df = (
        encode_skills(tables, [MOVE])
        .groupBy(*VISIT_KEY)
        .agg(F.collect_set("code").alias("terms"))
    )
    visits_df = moves_df.join(
        _get_first_skill_per_visit(tables, POSITION, "name"), list(VISIT_KEY), "left"
    )
    return _classify(visits_df, F.col("terms"), cutoff, "position")


def tag_notes(tables: Tables, cutoff: date) -> DataFrame:
    """Predict the move type of each note on or after ``cutoff`` from its text alone."""
    notes_df = (
        tables["class_attendance"]
        .filter(F.col("notes") != "")
        .select(*VISIT_KEY, "notes")
    )
    visits_df = notes_df.join(
        _get_first_skill_per_visit(tables, MOVE, "type"), list(VISIT_KEY), "left"
    )
    return _classify(visits_df, words(F.col("notes")), cutoff, "type")


def _get_first_skill_per_visit(
    tables: Tables, skill: SkillKind, column: str
) -> DataFrame:
    """Return ``column`` of each visit's first skill found in the catalog, as ``actual``."""
    catalog_df = (
        tables[skill.catalog].select("id", column).toDF(skill.id_column, "actual")
    )
    matched_df = tables[skill.fact].join(catalog_df, skill.id_column, "semi")
    first_skills_df = matched_df.groupBy(*VISIT_KEY).agg(
        F.min_by(skill.id_column, "id").alias(skill.id_column)
    )
    return first_skills_df.join(catalog_df, skill.id_column)


def _classify(
    visits_df: DataFrame, terms: Column, cutoff: date, target: str
) -> DataFrame:
    visits_df = materialize(
        visits_df.select(*VISIT_KEY, terms.alias("terms"), "actual"), "visits"
    )
    is_train = F.col("date") < cutoff
    vocabulary_df = visits_df.filter(is_train).select(F.explode("terms")).distinct()
    num_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TERM * vocabulary_df.count())
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_buckets
    )
    visits_df = hashing_tf.transform(visits_df)
    train_df = visits_df.filter(is_train & F.col("actual").isNotNull())
    inference_df = visits_df.filter(~is_train)

    predicted = F.lit(None).cast("string")
    if not train_df.isEmpty():
        label_indexer = StringIndexer(inputCol="actual", outputCol="label").fit(
            train_df
        )
        naive_bayes = NaiveBayes(
            smoothing=_SMOOTHING_TERMS / num_buckets,
            probabilityCol="",
            rawPredictionCol="",
        )
        inference_df = naive_bayes.fit(label_indexer.transform(train_df)).transform(
            inference_df
        )
        predicted = F.lit(list(label_indexer.labels))[F.col("prediction").cast("int")]
    return inference_df.select(
        *VISIT_KEY,
        F.col("actual").alias(f"actual_{target}"),
        predicted.alias(f"predicted_{target}"),
    )
