"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
Every stage except the last preserves the schema of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.llm import language
from matledger.llm.frames import filter_documents_by_id, read_corpus, deduplicate_by_id
from matledger.llm.jaccard import near_duplicate_groups
from matledger.llm.quality import select_by_quality
from matledger.llm.queries import describe_packing
from matledger.sources.scratch import materialize
from matledger.sources.tables import ensure_min_partitions


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by resampling towards the high-quality examples in ``labels``.

    Rows with a null id, null text or no words are dropped. Rows that share an id are kept or
    dropped together. Texts are scored on all their words, regardless of length.
    """
    quality_df = select_by_quality(
        ensure_min_partitions(docs), read_corpus(spark, sf_dir, "labels")
    )
    return filter_documents_by_id(docs, quality_df.filter("selected"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the languages in the ``lang`` column.

    Documents with a null ``lang`` or ``source`` are classified as usual. A row is dropped if its
    id is null, its text has no letters or uses an unseen script, or its top language has a
    probability below 0.5. Rows that share an id are all kept if any of them is identified.
    """
    features_df = language.extract_document_features(ensure_min_partitions(docs))
    predictions_df = language.identify_languages(
        features_df, language.train_language_model(docs), ["doc_id"]
    )
    return filter_documents_by_id(
        docs, predictions_df.filter(F.col("language") != language.UNDETERMINED)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    A text that is null or has no words forms its own group. Rows with a null id are dropped.
    Among rows that share an id, only the one whose text sorts first can be kept.
    """
    canonical_df = near_duplicate_groups(ensure_min_partitions(docs)).filter(
        F.col("doc_id") == F.col("component_id")
    )
    return filter_documents_by_id(
        deduplicate_by_id(docs, "doc_id", "text"), canonical_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk.

    Null text is treated as empty, and a duplicated id is packed only once.
    """
    return describe_packing(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    Empty input produces empty output. Extra columns are passed through and never read.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
