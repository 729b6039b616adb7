"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

A labelled page is a row with ``html`` and ``main_text``, which has one main-content block per line.
Labels can be written by hand or derived from semantic HTML with :func:`label_by_landmarks`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.llm.arrays import MEGABYTE, split_batches
from matledger.llm.crf import LinearChainCRF, fit_crf
from matledger.llm.frames import bounded_sample, extend_schema
from matledger.llm.html_blocks import Block, Page


def label_by_landmarks(pages: DataFrame, sample_size: int = 100) -> DataFrame:
    """Label up to ``sample_size`` pages that have an ``<article>`` or ``<main>`` landmark.

    The main text is the blocks inside the landmark, excluding boilerplate and link-heavy blocks.
    """

    def get_main_blocks(html: str) -> Iterator[Block]:
        page = Page(html)
        content_blocks = (page.blocks[index] for index in page.story)
        return (
            block
            for block in content_blocks
            if block.in_landmark and block.link_share < 0.5
        )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = map(get_main_blocks, batch["html"].to_pylist())
            yield batch.append_column(
                "main_text", pa.array(map(_joined, blocks), pa.string())
            )

    landmark_pages = pages.select("html").filter(
        F.col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    sample = bounded_sample(landmark_pages, "html", sample_size)
    return sample.mapInArrow(label_batches, "html string, main_text string")


def train_extractor(
    labelled_pages: DataFrame, sample_size: int = 1000
) -> LinearChainCRF:
    """Fit the CRF on up to ``sample_size`` distinct labelled pages.

    Pages are parsed on the executors, and only block features and labels are collected to the
    driver. Raises ``ValueError`` if no sampled page has any text.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            page, main_lines = Page(row["html"]), set(row["main_text"].split("\n"))
            if page.blocks:
                labels = [block.text in main_lines for block in page.blocks]
                yield pa.record_batch(
                    {"items": [list(page.features())], "labels": [labels]}
                )

    pages = labelled_pages.select("html", "main_text").dropna().distinct()
    sample = pages.orderBy(F.xxhash64("html", "main_text")).limit(sample_size)
    sequences = sample.mapInArrow(
        featurize, "items array<array<string>>, labels array<boolean>"
    )
    sequences = sequences.toArrow().to_pydict()
    if not sequences["labels"]:
        raise ValueError("No labelled page has any text")
    labels = np.fromiter(chain.from_iterable(sequences["labels"]), np.int64)
    features = list(chain.from_iterable(sequences["items"]))
    return fit_crf(features, list(map(len, sequences["labels"])), labels)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and ``n_chars`` per row.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order. Null, empty or boilerplate-only HTML yields an empty string, and
    malformed markup is parsed on a best-effort basis. Every input row produces an output row,
    regardless of its id or URL; other columns are ignored. No shuffle is required.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", MEGABYTE):
            parsed = [Page(html or "") for html in batch["html"].to_pylist()]
            lengths = [len(page.blocks) for page in parsed]
            labels = model.decode(
                [item for page in parsed for item in page.features()], lengths
            )
            page_labels = zip(parsed, np.split(labels, np.cumsum(lengths)))
            texts = [
                _joined(compress(page.blocks, is_main)) for page, is_main in page_labels
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select("page_id", "url", "html")
    extracted = input_df.mapInArrow(
        extract_batches, extend_schema(input_df.drop("html"), "text string")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _joined(blocks: Iterator[Block]) -> str:
    return "\n".join(block.text for block in blocks)
