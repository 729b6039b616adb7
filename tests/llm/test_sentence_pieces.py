from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from matledger.llm import queries
from matledger.llm.sentence_pieces import (
    PieceModel,
    Segmenter,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from matledger.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import rows_of
from tests.llm.rows import EDGE_CASE_TEXTS, documents, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


@settings(deadline=None, max_examples=500, database=None)
@given(text=st.text(" \n\r;=-aehnrst", min_size=1, max_size=40) | st.text(min_size=1))
def test_bpe_encoding_matches_sentencepiece(segmenter, library, text):
    text = text.replace("▁", " ")
    assert segmenter.encode(f" {text}") == library.encode(text)


@settings(deadline=None, database=None)
@given(
    longer=st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-12, -1)),
    text=st.text("ab", max_size=14),
)
def test_unigram_model_finds_highest_scoring_segmentation(longer, text):
    scores = {"a": -3, "b": -4, **longer}
    pieces = list(scores)

    @cache
    def best_score(suffix):
        candidates = (
            scores[p] + best_score(suffix[len(p) :])
            for p in pieces
            if suffix.startswith(p)
        )
        return max(candidates, default=0)

    unigram = PieceModel(
        {p: n for n, p in enumerate(pieces)}, scores, [], [], by_merges=False
    )
    path = [pieces[n] for n in Segmenter(unigram).encode(text)]
    assert "".join(path) == text and sum(map(scores.get, path)) == best_score(text)


def test_unigram_tie_break_prefers_longer_last_piece():
    scores = {"a": -1, "aa": -2}
    unigram = PieceModel({"a": 1, "aa": 2}, scores, [], [], by_merges=False)
    assert Segmenter(unigram).encode("aaa") == [1, 2]


def test_piece_ids_query_matches_sentencepiece(
    spark, usual_dir, usual_documents, library
):
    actual = rows_of(
        queries.piece_ids(spark, usual_dir), "doc_id", "ids", "round_trips"
    )
    assert actual == [
        (n, library.encode(text), True) for n, text in usual_documents.text.items()
    ]


@pytest.mark.usefixtures("small_arrow_batches")
def test_edge_case_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a▁ ▁b", " " * 100, "very long text " * 50_000]
    rows = [(None, "no id"), (0, ""), *enumerate(texts)]
    decoded_df = decode_pieces(encode_pieces(documents(spark, rows), model), model)
    assert rows_of(decoded_df) == [(doc_id, text or "") for doc_id, text in rows]
    assert not decode_pieces(
        encode_pieces(documents(spark, []), model), model
    ).collect()


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_id = model.ids[" Hello"]
    lead_byte_id = model.byte_ids[0xE2]
    rows = enumerate(
        [
            None,
            [],
            [1, hello_id, 2],
            [hello_id, lead_byte_id],
            [hello_id, 0, -1, None, 10**6],
        ]
    )
    decoded_df = decode_pieces(table(spark, "doc_id long, ids array<int>", rows), model)
    texts = [text for _, text in rows_of(decoded_df)]
    assert texts == ["", "", "Hello", "Hello�", "Hello" + " ⁇ " * 4]
