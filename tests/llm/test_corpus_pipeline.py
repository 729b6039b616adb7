import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from matledger.llm.frames import read_corpus
from matledger.llm.queries import get_reference_sql
from matledger.sources.scratch import materialize
from tests.comparing import connect, rows_of
from tests.llm.rows import COLLIDING_COLUMN_NAMES, documents, table


def test_each_stage_processes_previous_stage_output(spark, usual_dir, usual_documents):
    labels = pd.read_parquet(f"{usual_dir}/labels.parquet").set_index("doc_id").quality
    good_texts = usual_documents.text[labels.index[labels == 1]]
    longest = good_texts[good_texts.map(len).idxmax()]
    # Synthetic rows: no words, no letters, a null ID, and an exact duplicate and a
    # near-duplicate that each appear twice.
    numeric_text = "1 " + " ".join(
        str(10**exponent + n) for n in range(3) for exponent in (1, 2, 3)
    )
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, numeric_text),
        (None, longest),
        (5000, longest),
        (5000, longest),
    ]
    edge_cases += [(-4, f"{longest} the")] * 2
    docs_df = read_corpus(spark, usual_dir, "documents")
    docs_df = docs_df.unionByName(
        documents(spark, edge_cases), allowMissingColumns=True
    )

    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, usual_dir), name)
        outputs[name] = docs_df.toPandas()
        assert docs_df.columns == columns and set(COLLIDING_COLUMN_NAMES) <= set(
            columns
        )
    ids = {name: set(output.doc_id) for name, output in outputs.items()}

    assert ids["quality"] & set(labels.index) == set(good_texts.index) and not ids[
        "quality"
    ] & {-1, -2}
    assert ids["language"] == ids["quality"] - {-3}
    connection = connect(usual_dir)
    connection.from_df(outputs["language"].drop_duplicates("doc_id")).create_view(
        "documents"
    )
    groups = connection.sql(get_reference_sql("text_duplicates")).df()
    assert (
        ids["near_duplicates"] == set(groups.component_id)
        and -4 in ids["near_duplicates"]
    )
    assert outputs["near_duplicates"].doc_id.is_unique

    packed_df = corpus_pipeline.pack(spark, docs_df, usual_dir)
    completeness_df = packed_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert rows_of(completeness_df) == [
        (doc_id, True) for doc_id in sorted(ids["near_duplicates"])
    ]


def test_language_stage_drops_unidentified_documents(spark, usual_dir):
    known = [(1, "the quick brown fox", "en", "web"), (2, "the brown fox", None, None)]
    unknown = [
        (3, "未知の 文字", None, "web"),
        (4, "1234", "en", "web"),
        (5, None, "en", "web"),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, known + unknown), usual_dir
    )
    assert rows_of(filtered_df, "doc_id", "text", "lang", "source") == known


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
