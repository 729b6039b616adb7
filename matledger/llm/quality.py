"""Select high-quality documents by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted, one on known high-quality text and one on the raw corpus.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights.

The features are word unigrams, word bigrams and word *shape* bigrams. Shapes let the models detect
all-caps text, symbol runs, keyword lists and repeated words, even for words neither has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.llm.arrays import MEGABYTE, splitmix64, segment_sums, split_batches
from matledger.llm.frames import (
    in_small_batches,
    filter_documents_by_id,
    select_unique_by_id,
    deterministic_uniform,
)
from matledger.llm.words import WordSpans, find_words, hash_words
from matledger.operators.ordering import add_row_numbers
from matledger.sources.scratch import materialize

_NUM_NGRAM_FAMILIES = 3
_BATCH_BYTES = MEGABYTE // 2
# Pseudocount per n-gram that smooths the target model towards the raw model.
_PRIOR_COUNT = 8.0


@in_small_batches
def select_by_quality(
    documents: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Resample ``documents`` towards those whose ``quality`` in ``labels`` is 1.

    Returns ``doc_id``, ``log_weight``, ``rank`` and ``selected`` for every document. ``size`` is
    the number of documents to select. It defaults to the number whose weight reaches the threshold
    that best separates the good and bad labels, which filters out junk and little else.

    A text that is null or has no words gets a null weight, ranks last and is never selected. Unless
    both good and bad labels are present, all other documents are selected by default. Rows with a
    null id are dropped, and duplicate ids keep the smallest text and the lowest label. Null labels,
    labels with no matching document and other columns are ignored.
    """
    texts = select_unique_by_id(documents, "doc_id", "text")
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    target = filter_documents_by_id(texts, doc_labels.filter("good"))
    weights = materialize(
        compute_importance_weights(texts, fit_log_ratios(target, texts)), "weights"
    )
    if size is None:
        threshold = _find_best_threshold(weights.join(doc_labels, "doc_id"))
        size = weights.filter(F.col("log_weight") >= threshold).count()
    return gumbel_top_k(weights, size, seed)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = 14
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each n-gram family and hash bucket.

    Both models are fitted on the full ``text`` of every row. With no target text, all ratios are 1.
    """
    target_counts, raw_counts = (
        _count_ngrams(texts, bucket_bits) for texts in (target, raw)
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray, passage_words: int = 128
) -> DataFrame:
    """Return each row's ``doc_id`` and ``log_weight``, which is null for a text with no words.

    All words contribute, but a text longer than ``passage_words`` is normalized to the weight of an
    average passage of that length. Otherwise length would dominate the ranking of good documents.
    """

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            words = find_words(batch["text"])
            family_buckets = _hash_ngram_features(words, log_ratios.shape[1])
            word_scores = sum(
                ratios[buckets] for ratios, buckets in zip(log_ratios, family_buckets)
            )
            n_words = np.diff(words.borders)
            weights = segment_sums(word_scores, words.borders) / np.maximum(
                n_words / passage_words, 1
            )
            weights = pa.array(weights, mask=n_words == 0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "log_weight": weights})

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(compute_weights, "doc_id long, log_weight double")


def gumbel_top_k(weights: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Rank rows by ``log_weight`` plus Gumbel noise, and mark the first ``size`` as ``selected``.

    The noise is derived from ``doc_id`` and ``seed``, so task retries are deterministic. Ties are
    broken by the smaller id. Ranking is range-partitioned, so ``size`` may be most of the corpus.
    """
    noisy_weight = F.col("log_weight") - F.log(
        -F.log(deterministic_uniform("doc_id", seed))
    )
    keyed = weights.select(
        "doc_id", "log_weight", F.coalesce(-noisy_weight, F.lit(inf)).alias("order")
    )
    ranked = add_row_numbers(keyed, ["order", "doc_id"], "rank").drop("order")
    return ranked.withColumn(
        "selected", (F.col("rank") <= size) & F.col("log_weight").isNotNull()
    )


def _find_best_threshold(labeled_weights: DataFrame) -> float:
    """Return the log-weight threshold that misclassifies the fewest labeled documents."""
    # The passage length bounds the log weights, and therefore the number of integer bins collected.
    binned = labeled_weights.dropna().groupBy(F.floor("log_weight").alias("level"))
    histogram = sorted(
        binned.agg(F.count_if("good"), F.count_if(~F.col("good"))).collect()
    )
    bins, good_counts, bad_counts = np.array(histogram).reshape(-1, 3).T
    if not good_counts.any():
        return -inf
    split_index = int(np.argmin(np.cumsum([0, *(good_counts - bad_counts)[:-1]])))
    if not split_index:
        return -inf
    # Bias the threshold towards the bad side, since the target model overfits the good documents.
    return float(0.75 * (bins[split_index - 1] + 1) + 0.25 * bins[split_index])


def _count_ngrams(texts: DataFrame, bucket_bits: int) -> np.ndarray:
    shape = (_NUM_NGRAM_FAMILIES, 1 << bucket_bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            family_buckets = _hash_ngram_features(find_words(batch["text"]), shape[1])
            counts += [
                np.bincount(buckets, minlength=shape[1]) for buckets in family_buckets
            ]
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": counts.flat[nonzero_cells]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "cell long, uses long"
    )
    merged_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[merged_counts["cell"].to_numpy()] = merged_counts["uses"].to_numpy()
    return totals


def _hash_ngram_features(words: WordSpans, n_buckets: int) -> list[np.ndarray]:
    """Return the hash buckets of the unigram, bigram and shape bigram ending at each word."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[words.borders] = 0
        return shifted[:-1]

    hashes = hash_words(words)
    prev_hashes = lag(hashes)
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.starts + words.lengths - 1]]
    shapes = (
        first_class << 16
        | last_class << 8
        | np.minimum(words.lengths // 3, 5) << 1
        | (hashes == prev_hashes)
    )
    shape_bigrams = (lag(shapes) << 24 | shapes).view(np.uint64)
    families = (hashes, splitmix64(prev_hashes * 3 + hashes), splitmix64(shape_bigrams))
    return [(ngrams & (n_buckets - 1)).view(np.int64) for ngrams in families]


def _build_byte_classes() -> np.ndarray:
    """Map bytes to classes: lowercase, uppercase, digit, non-ASCII, and one per remaining byte."""
    classes = np.arange(256)
    for first, last in ("az", "AZ", "09", "\x80\xff"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    return classes


_BYTE_CLASSES = _build_byte_classes()
