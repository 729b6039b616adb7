"""Test the token store and sequence packing against full-text encoding by `tokenizers`."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from matledger.llm import queries, token_shards, tokenizing
from matledger.llm.arrays import splitmix64
from matledger.llm.packing import pack_sequences, explode_pieces
from matledger.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from matledger.llm.token_store import TokenStore, write_token_store
from tests.comparing import rows_of
from tests.faults import fail_first_attempt
from tests.llm.rows import EDGE_CASE_TEXTS, documents

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\xa0  　ab'sΣİ1.é́語の🥋", max_size=12
)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    (2**62, "long text " * 3000),
    (40, "b"),
    (40, "a"),
    (40, "a"),
]
TEXTS = dict(sorted(dict(ROWS).items()))

load_reference_tokenizer = cache(Tokenizer.from_file)


@cache
def word_encoder(path):
    return tokenizing.build_encoder(Path(path).read_text(encoding="utf-8"))


def encode_with_reference(path, text, eos_id):
    return [
        *load_reference_tokenizer(path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def encode_all(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    byte_vocabulary, word_vocabulary, texts
):
    for path in (byte_vocabulary, word_vocabulary):
        assert encode_all(word_encoder(path), texts) == [
            encode_with_reference(path, t, 0)[:-1] for t in texts
        ]


def test_cache_overflow_does_not_change_token_ids(
    byte_vocabulary, usual_documents, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    encoder = word_encoder.__wrapped__(byte_vocabulary)
    for text in usual_documents.text[:20]:
        assert encode_all(encoder, [text]) == [
            encode_with_reference(byte_vocabulary, text, 0)[:-1]
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(byte_vocabulary):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    tokenizer.normalizer = normalizers.Prepend(">")
    encoder = tokenizing.build_encoder(tokenizer.to_str())
    assert encode_all(encoder, ["a b c", None]) == [tokenizer.encode("a b c").ids, []]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    hashes = splitmix64(np.arange(size, dtype=np.uint64) * 7)
    slots = compute_slots(
        hashes, find_pilots(hashes)[compute_buckets(hashes, size)], size
    )
    assert sorted(slots) == list(range(size))
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.append(hashes, hashes[0]))


@pytest.mark.usefixtures("small_arrow_batches")
def test_token_store_returns_exactly_the_stored_documents(
    spark, word_vocabulary, tmp_path
):
    store_dir = tmp_path / "a store"
    input_df = documents(spark, [*ROWS, (None, "no id")])
    write_token_store(input_df, word_vocabulary, 2, str(store_dir), keys_per_part=1)
    expected = {
        doc_id: encode_with_reference(word_vocabulary, text, 2)
        for doc_id, text in TEXTS.items()
    }

    shards = [
        np.fromfile(file, "<u2") for file in sorted(store_dir.glob("shard-*.ids"))
    ]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == sum(
        expected.values(), []
    )

    store = TokenStore(spark, str(store_dir))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(doc_id) is None for doc_id in range(100, 200))
    requested_ids = [-3, 2, 2, None, 40, *range(100, 1000)]
    fetched = store.fetch(documents(spark, zip(requested_ids))).collect()
    assert sorted((row.doc_id, unpack_token_ids(row.ids)) for row in fetched) == [
        (doc_id, expected[doc_id]) for doc_id in (-3, 2, 40)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(input_df, word_vocabulary, 2, str(store_dir))


def test_token_store_handles_ids_over_16_bits_and_task_retries(
    spark, byte_vocabulary, tmp_path
):
    flaky_df = fail_first_attempt(documents(spark, [(1, "one"), (2, "two")]))
    store = write_token_store(flaky_df, byte_vocabulary, 70_000, str(tmp_path))
    assert store.get(2).tolist() == encode_with_reference(
        byte_vocabulary, "two", 70_000
    )


def test_empty_input_produces_empty_store_and_no_sequences(
    spark, byte_vocabulary, tmp_path
):
    store = write_token_store(documents(spark, []), byte_vocabulary, 2, str(tmp_path))
    assert store.get(1) is None and not store.fetch(documents(spark, [(1,)])).collect()
    assert not pack_sequences(documents(spark, []), byte_vocabulary, 0).collect()


def test_stored_tokens_query_matches_reference(
    spark, usual_dir, usual_documents, word_vocabulary
):
    expected, start = [], 0
    for doc_id, text in usual_documents.text.items():
        ids = encode_with_reference(word_vocabulary, text, 2)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert rows_of(queries.stored_tokens(spark, usual_dir)) == expected


@pytest.mark.usefixtures("small_arrow_batches")
def test_packing_splits_token_stream_into_fixed_size_windows(
    spark, byte_vocabulary, monkeypatch
):
    monkeypatch.setattr(token_shards, "_TOKENS_PER_TASK", 3000)
    input_df = documents(spark, [*reversed(ROWS), (None, "no id")])
    sequences_df = pack_sequences(input_df, byte_vocabulary, 0, window=50, pad_id=9)
    expected = {
        doc_id: encode_with_reference(byte_vocabulary, text, 0)
        for doc_id, text in TEXTS.items()
    }
    token_stream = sum(expected.values(), [])

    windows = [
        unpack_token_ids(ids) for _, ids in rows_of(sequences_df, "sequence_id", "ids")
    ]
    assert {len(ids) for ids in windows} == {50}
    assert sum(windows, []) == token_stream + [9] * (-len(token_stream) % 50)
    reconstructed = {doc_id: [] for doc_id in expected}
    for doc_id, start, ids in rows_of(
        explode_pieces(sequences_df), "doc_id", "start", "ids"
    ):
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += unpack_token_ids(ids)
    assert reconstructed == expected


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, byte_vocabulary):
    sequences_df = pack_sequences(
        documents(spark, zip(range(10))), byte_vocabulary, 7, window=6
    )
    windows = [
        unpack_token_ids(ids) for _, ids in rows_of(sequences_df, "sequence_id", "ids")
    ]
    assert windows == [[7] * 6, [7] * 4]


def test_packed_pieces_query_matches_reference(
    spark, usual_dir, usual_documents, byte_vocabulary
):
    expected, position = [], 0
    for doc_id, text in usual_documents.text.items():
        ids = encode_with_reference(byte_vocabulary, text, 0)
        start = 0
        while piece := ids[start : start + 1024 - position % 1024]:
            sequence_and_offset = divmod(position, 1024)
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    checksum(piece),
                    len(ids),
                    *sequence_and_offset,
                )
            )
            start = start + len(piece)
            position = position + len(piece)
    assert rows_of(queries.packed_pieces(spark, usual_dir)) == expected
