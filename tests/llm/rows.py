"""Small synthetic inputs covering the edge cases that corpus operators must handle."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names of columns that the operators create themselves.
COLLIDING_COLUMN_NAMES = (
    "id key count rank score digest start ids size shard offset root node group host declared"
    " language selected log_weight component_id n_tokens tree_id seat is_leaf main_text"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces \n\n and  lines\r\n",
    "It's 12,345 o'clock    here　 \u0085 now",
    "ΟΔΟΣ İstanbul é ́ ﬁ 語の 文。 🥋\x00 end",
    "a <|endoftext|> b<|startoftext|>",
    "x" * 3000 + " tail",
]


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
    return df.withColumns(
        {
            name: F.lit("x")
            for name in COLLIDING_COLUMN_NAMES
            if name not in schema.names
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string, lang string, source string", rows)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "vec_id long, embedding array<float>", rows)
