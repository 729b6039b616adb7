"""Extract recurring topics from class notes.

Notes consist of very short sentences, on which document-level topic models perform poorly. A topic
is instead a community of terms that co-occur in sentences more often than expected by chance. The
full vocabulary is used, and the number of topics is inferred from the data.

A term's *intra-community ratio* is the fraction of its co-occurrence weight that comes from its own
topic. Filler words in any language co-occur with everything, so they neither rank as top terms nor
form a topic of their own.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import month_label
from matledger.functions.text import split_sentences, words
from matledger.operators.communities import find_communities
from matledger.operators.ordering import add_row_numbers
from matledger.operators.ranking import get_first_n_per_group
from matledger.operators.skew import aggregate_for_skew_join
from matledger.sources.scratch import materialize

NUM_TOP_TERMS = 6


def extract_monthly_topics(attendance: DataFrame, resolution: float = 2.0) -> DataFrame:
    """Return ``top_terms``, ``num_words`` and monthly word ``share`` per month and ``topic``.

    A higher ``resolution`` yields more, narrower topics. Topic 0 is the largest, and the null
    topic collects words that are not clustered with any other word.
    """
    sentences = materialize(_extract_sentence_keywords(attendance), "remarks")
    pairs = materialize(_build_word_pairs(sentences), "word-pairs")
    term_communities = find_communities(pairs, resolution).toDF("term", "community")
    topics = _summarize_topics(pairs, term_communities)

    occurrences = sentences.select("month", "count", F.explode("terms").alias("term"))
    counts = materialize(
        aggregate_for_skew_join(
            occurrences, ["month", "term"], F.sum("count").alias("count")
        )
        .join(term_communities, "term", "left")
        .join(topics, "community", "left")
        .groupBy(month_label("month").alias("month"), "topic", "top_terms")
        .agg(F.sum("count").alias("num_words")),
        "topic-months",
    )
    monthly_totals = aggregate_for_skew_join(
        counts, ["month"], F.sum("num_words").alias("all_words")
    )
    share = (F.col("num_words") / F.col("all_words")).alias("share")
    return counts.join(monthly_totals, "month").select(*counts.columns, share)


def _extract_sentence_keywords(attendance: DataFrame) -> DataFrame:
    """Return each distinct sentence's terms, without stop words, and its monthly ``count``."""
    sentences = attendance.select(
        "date", F.explode(split_sentences(F.col("notes"))).alias("sentence")
    )
    counts = sentences.groupBy(
        F.trunc("date", "month").alias("month"), "sentence"
    ).count()
    tokenized = counts.withColumn(
        "words", words(F.regexp_replace("sentence", r"\p{N}+", " "))
    )
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", caseSensitive=True, locale="en"
    )
    return remover.transform(tokenized).select("month", "terms", "count")


def _build_word_pairs(sentences: DataFrame) -> DataFrame:
    """Build co-occurrence edges, splitting a ``weight`` of 1 per occurrence among its neighbors."""
    multi_term = sentences.filter(F.size("terms") > 1)
    distinct = multi_term.groupBy("terms").agg(F.sum("count").alias("count"))
    return (
        distinct.withColumn("weight", F.col("count") / (F.size("terms") - 1))
        .withColumn("term", F.explode("terms"))
        .withColumn("neighbor", F.explode("terms"))
        .filter(F.col("term") != F.col("neighbor"))
        .groupBy("term", "neighbor")
        .agg(F.sum("weight").alias("weight"))
    )


def _summarize_topics(pairs: DataFrame, term_communities: DataFrame) -> DataFrame:
    """Return the ``topic`` number and ``top_terms`` of each multi-term ``community``."""
    edges = pairs.join(term_communities, "term").join(
        term_communities.toDF("neighbor", "theirs"), "neighbor"
    )
    intra_weight = F.sum(F.when(F.col("community") == F.col("theirs"), F.col("weight")))
    intra_ratio = intra_weight / F.sum("weight")
    terms = edges.groupBy("community", "term").agg(
        F.round(intra_weight * intra_ratio, 6).alias("telling")
    )
    terms = materialize(terms.dropna(), "topic-terms")
    ranked = get_first_n_per_group(
        terms, ["community"], [F.desc("telling"), "term"], NUM_TOP_TERMS, "place"
    )
    top_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
        "top_terms"
    )
    sizes = terms.groupBy("community").agg(
        F.round(-F.sum("telling"), 3).alias("smallness")
    )
    numbered = add_row_numbers(sizes, ["smallness", "community"], "topic", start=0)
    topics = numbered.join(ranked.groupBy("community").agg(top_terms), "community")
    return topics.select("community", F.col("topic").cast("int"), "top_terms")
