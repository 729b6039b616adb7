"""Queries that run each corpus operator on a full table in a data directory with default settings."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from importlib import resources
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.llm import language, packing, quality, sentence_pieces
from matledger.llm.chat_trees import build_chat_trees, read_conversations
from matledger.llm.embedding_duplicates import group_duplicate_embeddings
from matledger.llm.frames import read_corpus
from matledger.llm.jaccard import near_duplicate_groups
from matledger.llm.prefix_forest import find_nearest_neighbors
from matledger.llm.token_store import write_token_store
from matledger.llm.tokenizing import resolve_tokenizer_path
from matledger.operators.stacking import union_by_name
from matledger.sources.scratch import materialize, create_scratch_folder
from matledger.sources.tables import ensure_min_partitions

_CONVERSATIONS_PER_BATCH = 4096


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    return near_duplicate_groups(
        ensure_min_partitions(read_corpus(spark, data_dir, "documents"))
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, duplicate group and keep flag at cosine similarity >= 0.95."""
    return group_duplicate_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbors(embeddings, F.col("vec_id") % 20 == 0, k=20)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, fetch each by id, and checksum the fetched tokens."""
    documents = read_corpus(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    store = write_token_store(
        documents, tokenizer_path, 2, create_scratch_folder(spark, "token-store")
    )
    fetched = store.fetch(documents)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return describe_packing(read_corpus(spark, data_dir, "documents"), tokenizer_dir)


def describe_packing(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`packed_pieces` on an arbitrary DataFrame of documents."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.explode_pieces(
        packing.pack_sequences(documents, tokenizer_path, 0, window=1024)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def describe_chat_trees(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Store conversations as prefix trees, read them back, and return digests of their content."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    nodes = materialize(build_chat_trees(conversations, tokenizer_path), "chat-trees")
    turns = read_conversations(nodes, tokenizer_path)
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.mapInArrow(
        _digest_conversations,
        "conv_id long, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = sentence_pieces.load_piece_model(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    documents = ensure_min_partitions(read_corpus(spark, data_dir, "documents"))
    encoded = sentence_pieces.encode_pieces(documents, model, verify=True)
    return encoded.select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", "round_trips"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has a ``doc_id`` or ``page_id``."""
    documents = read_corpus(spark, data_dir, "documents")
    pages = ensure_min_partitions(read_corpus(spark, data_dir, "pages"))
    features = [
        language.extract_document_features(ensure_min_partitions(documents)),
        language.extract_page_features(pages),
    ]
    model = language.train_language_model(documents)
    key_cols = ["doc_id", "page_id"]
    return language.identify_languages(
        union_by_name(features, fill_missing=True), model, key_cols
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    documents = ensure_min_partitions(read_corpus(spark, data_dir, "documents"))
    return quality.select_by_quality(documents, read_corpus(spark, data_dir, "labels"))


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for ``text_duplicates`` or ``chat_digests``."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    turns = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(turns, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _CONVERSATIONS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _digest_conversation(conv_id: int, turns: Iterator[dict]) -> dict:
    turns_hasher, loss_hasher = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for turn in turns:
        turns_hasher.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hasher.update(turn["loss_text"].encode())
        n_turns += 1
        loss_chars += len(turn["loss_text"])
        formatted_chars += turn["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hasher.hexdigest(),
        "formatted_chars": formatted_chars,
    }
