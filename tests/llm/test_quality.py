from math import log

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matledger.llm.frames import read_corpus
from matledger.llm.quality import (
    fit_log_ratios,
    gumbel_top_k,
    compute_importance_weights,
    select_by_quality,
)
from tests.comparing import rows_of
from tests.llm.rows import documents, table

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic texts: one high quality and one deliberately low quality.
GOOD = "The class began with a short drill, and then we rolled. " * 5
JUNK = "BUY!! $$$ " * 30


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, large_dir):
    labels_df = read_corpus(spark, large_dir, "labels")
    is_train = F.col("doc_id") % 2 == 0
    result_df = select_by_quality(
        read_corpus(spark, large_dir, "documents"), labels_df.where(is_train)
    )
    held_out = result_df.join(labels_df.where(~is_train), "doc_id").toPandas()
    selection_rates = held_out.groupby("quality").selected.mean()
    assert selection_rates[1] >= 0.995 and selection_rates[0] <= 0.03
    assert rows_of(result_df, "rank") == list(zip(range(1, 10_001)))


def test_importance_weight_is_target_to_raw_likelihood_ratio(spark):
    target_df, raw_df = (
        documents(spark, enumerate(texts)) for texts in ("a" * 30, "a" * 30 + "B" * 90)
    )
    weights_df = compute_importance_weights(
        documents(spark, enumerate("aB")), fit_log_ratios(target_df, raw_df)
    )
    # A single word yields three n-grams. The target is a quarter of the corpus, and smoothing
    # adds eight pseudo-counts.
    expected = [3 * log((30 + 8) / (30 / 4 + 8)), 3 * log(8 / (90 / 4 + 8))]
    assert [weight for _, weight in rows_of(weights_df)] == pytest.approx(expected)


@pytest.mark.usefixtures("many_partitions")
def test_sampling_is_proportional_to_weight_and_deterministic(spark):
    weight = F.col("doc_id") % 3 * 2 + 1
    weights_df = (
        spark.range(90_000).toDF("doc_id").withColumn("log_weight", F.log(weight))
    )

    def sample_ids(df, seed):
        return pd.Series(
            sorted(gumbel_top_k(df, 2700, seed).where("selected").toPandas().doc_id)
        )

    baseline = sample_ids(weights_df, 0)
    assert len(baseline) == 2700
    assert list(baseline.groupby(baseline % 3).size()) == pytest.approx(
        [300, 900, 1500], abs=75
    )
    assert sample_ids(weights_df.repartition(7), 0).equals(baseline) and not sample_ids(
        weights_df, 1
    ).equals(baseline)


@pytest.mark.usefixtures("small_arrow_batches")
def test_handles_edge_case_rows(spark):
    texts = [GOOD, JUNK, None, "", " \n", GOOD * 3000, JUNK * 3000, GOOD]
    docs_df = documents(spark, [*enumerate(texts), (0, GOOD), (7, None), (None, GOOD)])
    label_rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, 1), (5, 1), (7, None), (99, 1)]
    labels_df = table(spark, LABELS_SCHEMA, label_rows)
    result = (
        select_by_quality(docs_df, labels_df)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(result.index) == list(range(8)) and list(
        result.index[result.selected]
    ) == [0, 5, 7]
    assert result["rank"][result.log_weight.isna()].to_dict() == {2: 6, 3: 7, 4: 8}


@pytest.mark.parametrize("labelled", [[], [(0, 1)], [(1, 0)]])
def test_keeps_all_non_null_texts_when_a_label_class_is_missing(spark, labelled):
    docs_df = documents(spark, enumerate([GOOD, JUNK, None]))
    result_df = select_by_quality(docs_df, table(spark, LABELS_SCHEMA, labelled))
    assert rows_of(result_df, "doc_id", "selected") == [
        (0, True),
        (1, True),
        (2, False),
    ]
