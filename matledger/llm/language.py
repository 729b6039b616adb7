"""Bayesian language identification from the text, its declared language and its host.

    P(language | row) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from hashed byte trigrams. The accuracy of declared languages is
estimated from the corpus. The host gives a hierarchical prior: the language distribution of its
other texts is smoothed towards that of its domain, then its suffix (TLD), and finally the whole
corpus and the language of the suffix's country. The text likelihood dominates for long texts, while
short or ambiguous ones depend more on the declaration and the prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.llm.arrays import (
    MEGABYTE,
    to_list_array,
    to_matrix,
    get_bytes_and_offsets,
    segment_sums,
    split_batches,
    wrap_texts,
)
from matledger.llm.frames import (
    bounded_sample,
    extend_schema,
    in_small_batches,
    filter_documents_by_id,
)
from matledger.operators.skew import broadcast_if_small
from matledger.sources.scratch import materialize

UNDETERMINED = "und"
# Country-code TLDs whose sites mostly use one language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST_LEVELS = ("suffix", "domain", "host")
_BUCKET_BITS = 16
_BATCH_BYTES = MEGABYTE // 4
_COUNTRY_PRIOR_WEIGHT = 0.8
# Uniform weight added to every prior, since any host can have a page in any language.
_UNIFORM_PRIOR_WEIGHT = 0.001
# Pseudocounts of correct and incorrect declarations, added to the counts from the corpus.
_RIGHT_DECLARATIONS, _WRONG_DECLARATIONS = 9, 1
# Keep lowercase ASCII letters and non-ASCII bytes; map digits, punctuation and the rest to spaces.
_LETTER_LOOKUP = np.array(
    [b if b >= 0x80 or chr(b).islower() else 0x20 for b in range(256)], np.uint32
)

_DOMAIN_PATTERN = (
    r"[^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]*)?$"
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)


class LanguageModel(NamedTuple):
    """Trigram bucket log probabilities per language, and a mask of the buckets seen in training."""

    languages: list[str]
    log_probabilities: np.ndarray
    seen: np.ndarray


@in_small_batches
def train_language_model(
    documents: DataFrame, sample_size: int = 20_000, max_languages: int = 200
) -> LanguageModel:
    """Fit a trigram model on the full ``text`` of up to ``sample_size`` documents with a ``lang``.

    Rows with a null id or a null or empty language are ignored. Raises ``ValueError`` if the sample
    has more than ``max_languages`` distinct labels, which bounds model size (256 KB per language).
    """
    labelled = documents.select("doc_id", "lang", "text").filter(F.col("lang") != "")
    sampled_ids = bounded_sample(
        labelled.select("doc_id", "lang").dropna(), "doc_id", sample_size
    )
    sampled_ids = materialize(sampled_ids, "language-sample")
    languages = sorted(
        row.lang for row in sampled_ids.select("lang").distinct().collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"Found {len(languages)} languages, but allowed {max_languages}"
        )
    shape = (len(languages), 1 << _BUCKET_BITS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape[0] * shape[1], np.int64)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            buckets, offsets = _hash_trigrams(batch["text"])
            language_indices = np.repeat(
                _lookup_indices(batch["lang"], languages), np.diff(offsets)
            )
            np.add.at(counts, language_indices * shape[1] + buckets, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "uses": counts[nonzero_cells]})

    sample = filter_documents_by_id(labelled, sampled_ids).filter(
        F.col("lang").isin(languages)
    )
    partition_counts = sample.mapInArrow(count_trigrams, "cell long, uses long")
    totals = partition_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    trigram_counts = np.zeros(shape)
    trigram_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    # Use the same probability floor for all languages so unseen trigrams don't favor the rarest.
    probabilities = (
        trigram_counts / np.maximum(trigram_counts.sum(axis=1, keepdims=True), 1)
        + 0.1 / shape[1]
    )
    return LanguageModel(
        languages, np.log(probabilities).astype(np.float32), trigram_counts.any(axis=0)
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, visible ``text``, ``declared`` language and ``host``."""
    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    return pages.select(
        "page_id",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.lower(F.coalesce(*declarations)).alias("declared"),
        F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1).alias("host"),
    )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text``, null ``declared`` and ``source`` as ``host``."""
    declared = F.lit(None).cast("string").alias("declared")
    return documents.select("doc_id", "text", declared, F.col("source").alias("host"))


@in_small_batches
def identify_languages(
    features: DataFrame,
    model: LanguageModel,
    keys: Sequence[str],
    min_confidence: float = 0.5,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Return each row's ``keys`` with the predicted ``language``, ``confidence`` and ``by_text``.

    ``features`` must have ``text``, ``declared`` and ``host``. ``by_text`` is the prediction from
    the text alone. ``prior_strength`` is the weight of a parent level's prior, in number of texts.

    The language is ``und`` if the confidence is below ``min_confidence``. It is also ``und``, with
    confidence 0, if the text is null, has no letters or consists mostly of unseen trigrams, or if
    the model has no languages. Null or unknown declarations are ignored, and rows without a host
    share one prior. Ties are broken alphabetically. Every input row produces an output row,
    including duplicates, and other columns are ignored.
    """
    input_df = features.select(
        F.struct(*keys).alias("key"), "text", "declared", *_host_level_columns()
    )
    if not model.languages:
        undetermined = F.lit(UNDETERMINED)
        return input_df.select("key.*").withColumns(
            {
                "language": undetermined,
                "confidence": F.lit(0.0),
                "by_text": undetermined,
            }
        )
    scored = materialize(_score_texts(input_df, model), "text-languages")
    language_counts = broadcast_if_small(
        _count_by_host_level(scored, model.languages), "address-languages"
    )
    corpus_row = language_counts.filter(F.col("level") == "corpus").first()
    corpus_counts, n_correct, n_declared = (
        corpus_row[2:] if corpus_row else (0.0, 0.0, 0)
    )
    total_pseudocount = _RIGHT_DECLARATIONS + _WRONG_DECLARATIONS
    declaration_accuracy = (n_correct + _RIGHT_DECLARATIONS) / (
        n_declared + total_pseudocount
    )
    for level in _HOST_LEVELS:
        level_counts = language_counts.filter(F.col("level") == level).select(
            "name", "tally"
        )
        scored = scored.join(level_counts.toDF(level, f"{level}_tally"), level)
    languages = model.languages

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*languages, UNDETERMINED])
        for batch in batches:
            text_scores = to_matrix(batch["by_text"])
            prior = _compute_host_priors(
                batch, np.array(corpus_counts), languages, prior_strength
            )
            joint = (
                text_scores
                * prior
                * _compute_declaration_likelihoods(
                    batch, languages, declaration_accuracy
                )
            )
            has_score = text_scores.any(axis=1)
            confidence = joint.max(axis=1) / np.where(has_score, joint.sum(axis=1), 1)
            is_confident = has_score & (confidence >= min_confidence)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "language": labels[
                        np.where(is_confident, joint.argmax(axis=1), -1)
                    ],
                    "confidence": confidence,
                    "by_text": labels[
                        np.where(has_score, text_scores.argmax(axis=1), -1)
                    ],
                }
            )

    prediction_schema = "language string, confidence double, by_text string"
    predictions = scored.mapInArrow(
        predict_batches, extend_schema(input_df.select("key"), prediction_schema)
    )
    return predictions.select("key.*", "language", "confidence", "by_text")


def _host_level_columns() -> list[Column]:
    host = F.rtrim(F.lower(F.coalesce("host", F.lit(""))), F.lit("."))
    domain = F.regexp_extract(F.substring_index(host, ".", -3), _DOMAIN_PATTERN, 0)
    levels = (F.substring_index(host, ".", -1), domain, host)
    return [level.alias(name) for name, level in zip(_HOST_LEVELS, levels)]


def _score_texts(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``by_text``: likelihoods normalized to sum to 1, or 0 if unscorable."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, model.seen)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probabilities, seen = broadcast_model.value
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            buckets, offsets = _hash_trigrams(batch["text"])
            sums = [
                segment_sums(log_probs.take(buckets), offsets)
                for log_probs in log_probabilities
            ]
            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting it.
            log_likelihoods = np.column_stack(sums) / 3
            scores = np.exp(
                log_likelihoods
                - np.logaddexp.reduce(log_likelihoods, axis=1, keepdims=True)
            )
            scores[
                2 * segment_sums(seen.take(buckets), offsets) <= np.diff(offsets)
            ] = 0
            text_scores = to_list_array(
                scores.ravel(), np.arange(len(batch) + 1) * len(sums)
            )
            yield batch.drop_columns("text").append_column("by_text", text_scores)

    return df.mapInArrow(
        score_batches, extend_schema(df.drop("text"), "by_text array<double>")
    )


def _count_by_host_level(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Roll up soft counts of texts per language by host, domain, suffix and the whole corpus."""
    text_scores = F.col("by_text")
    score_by_language = F.map_from_arrays(F.lit(languages), text_scores)
    agreement = F.when(
        F.array_max(text_scores) > 0,
        F.try_element_at(score_by_language, F.col("declared")),
    )
    finest_first = _HOST_LEVELS[::-1]
    level = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in finest_first)
    )
    totals = scored.rollup(*_HOST_LEVELS).agg(
        F.array(*(F.sum(text_scores[index]) for index in range(len(languages)))).alias(
            "tally"
        ),
        F.coalesce(F.sum(agreement), F.lit(0.0)).alias("n_right"),
        F.count(agreement).alias("n_declared"),
    )
    return totals.select(
        F.coalesce(level, F.lit("corpus")).alias("level"),
        F.coalesce(*finest_first).alias("name"),
        "tally",
        "n_right",
        "n_declared",
    )


def _compute_host_priors(
    batch: pa.RecordBatch,
    corpus_counts: np.ndarray,
    languages: list[str],
    prior_strength: float,
) -> np.ndarray:
    text_scores = to_matrix(batch["by_text"])

    def smooth(counts: np.ndarray, parent_prior: np.ndarray | float) -> np.ndarray:
        # Leave each text out of its own prior to avoid double counting.
        weights = np.maximum(counts - text_scores, 0) + prior_strength * parent_prior
        return weights / weights.sum(axis=1, keepdims=True)

    prior = smooth(corpus_counts, 1 / len(languages))
    for index, language in enumerate(languages):
        in_country = (
            _lookup_indices(batch["suffix"], COUNTRY_SUFFIXES.get(language, ())) >= 0
        )
        prior[in_country] *= 1 - _COUNTRY_PRIOR_WEIGHT
        prior[in_country, index] += _COUNTRY_PRIOR_WEIGHT
    for level in _HOST_LEVELS:
        prior = smooth(to_matrix(batch[f"{level}_tally"]), prior)
    return prior + _UNIFORM_PRIOR_WEIGHT / len(languages)


def _compute_declaration_likelihoods(
    batch: pa.RecordBatch, languages: list[str], accuracy: float
) -> np.ndarray:
    is_declared = _lookup_indices(batch["declared"], languages)[:, None] == np.arange(
        len(languages)
    )
    return np.where(is_declared, accuracy, (1 - accuracy) / max(len(languages) - 1, 1))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and per-text offsets."""
    data, offsets = get_bytes_and_offsets(wrap_texts(pc.utf8_lower(texts), " ", " "))
    data = _LETTER_LOOKUP.take(data)
    centers = np.flatnonzero(data[1:-1] != 0x20)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).take(centers)
    # Fibonacci hashing: multiply by 2**32 divided by the golden ratio.
    buckets = trigrams * 0x9E3779B1 >> 32 - _BUCKET_BITS
    return buckets.astype(np.int64), np.searchsorted(centers, offsets - 1)


def _lookup_indices(values: pa.Array, names: Sequence[str]) -> np.ndarray:
    """Return the index of each value in ``names``, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=pa.array(names, values.type))
        .fill_null(-1)
        .to_numpy()
    )
