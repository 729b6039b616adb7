import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matledger.llm import queries
from matledger.llm.frames import read_corpus
from matledger.llm.language import (
    extract_document_features,
    identify_languages,
    extract_page_features,
    train_language_model,
)
from tests.comparing import rows_of
from tests.llm.rows import documents, table

LANGUAGE_INPUT_SCHEMA = "name string, text string, declared string, host string"
# Two synthetic languages, each with one unique word, plus one word shared by both.
GERMAN = "kkk " * 9
FRENCH = "qqq " * 9
EITHER = "mmm"


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [(1, "kkk mmm", "de"), (2, "qqq mmm", "fr")])
    )


def run_language_identification(spark, model, rows, **kwargs):
    result_df = identify_languages(
        table(spark, LANGUAGE_INPUT_SCHEMA, rows), model, ["name"], **kwargs
    )
    return result_df.toPandas().set_index("name")


def test_accuracy_on_held_out_documents(spark, large_dir):
    corpus_df = read_corpus(spark, large_dir, "documents")
    is_train = F.col("doc_id") % 10 == 0
    trained_model = train_language_model(corpus_df.where(is_train), sample_size=500)
    result_df = identify_languages(
        extract_document_features(corpus_df.where(~is_train)), trained_model, ["doc_id"]
    )
    predictions = result_df.join(
        corpus_df.select("doc_id", "lang"), "doc_id"
    ).toPandas()
    assert (
        len(predictions) == 9000
        and (predictions.language == predictions.lang).mean() >= 0.995
    )


def test_identifies_all_documents_and_pages_in_dataset(
    spark, usual_dir, usual_documents
):
    result = queries.languages(spark, usual_dir).toPandas()
    pages = pd.read_parquet(f"{usual_dir}/pages.parquet").merge(result, on="page_id")
    assert len(result) == len(usual_documents) + len(pages) == 1250
    assert (pages.url.str.split("/").str[3] == pages.language).mean() >= 0.99


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, model
):
    context = [("", FRENCH, None, "a.paris.org"), ("", GERMAN, None, "a.bonn.org")] * 30
    context += [
        ("", GERMAN, None, "de.paris.org"),
        ("", FRENCH, None, "fr.bonn.org"),
    ] * 12
    context += [
        ("", FRENCH, None, "x.one.co.za"),
        ("", GERMAN, None, "x.two.co.za"),
    ] * 12
    cases = {
        "declared de": (EITHER, "de", "new.com", "de"),
        "declared fr": (EITHER, "fr", "new.net", "fr"),
        "suffix de": (EITHER, None, "new.at", "de"),
        "suffix fr": (EITHER, None, "NEW.FR.", "fr"),
        "domain de": (EITHER, None, "new.bonn.org", "de"),
        "domain fr": (EITHER, None, "new.paris.org", "fr"),
        "domain below co": (EITHER, None, "new.one.co.za", "fr"),
        "host over domain": (EITHER, None, "fr.bonn.org", "fr"),
        "text over all": (GERMAN, "fr", "a.paris.org", "de"),
    }
    result = run_language_identification(
        spark, model, context + [(name, *row[:3]) for name, row in cases.items()]
    )
    assert result.language[list(cases)].tolist() == [row[3] for row in cases.values()]
    assert result.confidence[list(cases)].min() > 0.6


def test_posterior_matches_manual_calculation(spark, model):
    rows = [("", FRENCH, "de", "a.org")] * 10 + [("x", EITHER, "fr", "a.org")]
    result = run_language_identification(spark, model, rows)
    prior = 0.5
    for _ in ("corpus", "suffix", "domain", "host"):
        prior = (10 + 10 * prior) / 20
    # Ten declared languages are wrong and one counts as half correct. Smoothing adds ten
    # pseudo-counts, nine of them correct.
    declared_accuracy = (0.5 + 9) / (11 + 10)
    joint = (np.array([prior, 1 - prior]) + 0.0005) * [
        declared_accuracy,
        1 - declared_accuracy,
    ]
    assert result.confidence["x"] == pytest.approx(joint[0] / joint.sum(), abs=1e-6)


@pytest.mark.usefixtures("small_arrow_batches")
def test_handles_edge_case_rows(spark, model):
    unidentifiable = [None, "", " \n", "12 ?!", "これは 未知の 文字"]
    rows = [("unreadable", text, "de", "a.de") for text in unidentifiable]
    rows += [("no host", FRENCH * 30_000, "zz", None)] * 2 + [
        ("odd host", GERMAN, "", "..")
    ] * 2
    result = run_language_identification(
        spark, model, [*rows, ("tie", EITHER, None, "b.org")], min_confidence=0.6
    )
    assert result.loc["unreadable"].values.tolist() == [["und", 0, "und"]] * 5
    assert result.language[["no host", "odd host"]].tolist() == ["fr", "fr", "de", "de"]
    assert result.loc["tie"].tolist() == ["und", pytest.approx(0.5), "de"]
    assert run_language_identification(spark, model, []).empty


def test_language_is_undetermined_without_training_labels(spark):
    unlabelled_df = documents(spark, [(1, GERMAN, None), (2, GERMAN, "")])
    empty_model = train_language_model(unlabelled_df)
    result_df = identify_languages(
        extract_document_features(unlabelled_df), empty_model, ["doc_id"]
    )
    assert rows_of(result_df, "language", "confidence") == [("und", 0.0)] * 2


def test_extracts_text_declared_language_and_host_from_pages(spark):
    # Synthetic pages and URLs.
    rows = [
        (
            1,
            "HTTPS://me@WWW.Site.FR:8080/a?b",
            "<HTML class=x LANG='fr-CA'><script>no</script>oui",
        ),
        (
            2,
            "site.de/x y",
            '<meta content="de" http-equiv="Content-Language">ja&amp;<!-- no',
        ),
        (3, None, None),
    ]
    features_df = extract_page_features(
        table(spark, "page_id long, url string, html string", rows)
    )
    assert rows_of(features_df.withColumn("text", F.trim("text"))) == [
        (1, "oui", "fr", "www.site.fr"),
        (2, "ja", "de", "site.de"),
        (3, None, None, None),
    ]
