from __future__ import annotations

import pandas as pd
import pytest

from matledger.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def usual_documents(usual_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{usual_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def small_arrow_batches(spark, many_partitions):
    """Reduce the Arrow batch size so each task processes many batches, as on a cluster."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    yield
    spark.conf.unset(conf_key)
