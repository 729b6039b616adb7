"""Encode batches of texts to token ids and decode them back.

Tokenizers encode a word the same way regardless of its position, and most words in a corpus are
repeats. Each worker therefore tokenizes a word once and caches its token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matledger.llm.arrays import (
    MEGABYTE,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

EncodeStrings = Callable[[list[str]], list[list[int]]]

_CACHE_BYTES = 64 * MEGABYTE
_STRINGS_PER_CALL = 2048
# Fall back to whole-text encoding if word-by-word encoding gives different ids for this text.
_PROBE_TEXT = "It's of the  end.\n\nA\tline, 12 345 é 語 \n x!\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordEncoder:
    """Encodes texts word by word, using a size-bounded cache of token ids per word."""

    def __init__(self, encode_strings: EncodeStrings, by_word: bool):
        self._encode_strings = encode_strings
        self._by_word = by_word
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts are treated as empty."""
        texts = texts.fill_null("")
        if not self._by_word:
            ids = self._encode_anew(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, offsets = _split_before_whitespace(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode_anew(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_anew(self, strings: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            id_lists = self._encode_strings(
                strings[start : start + _STRINGS_PER_CALL].to_pylist()
            )
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            chunks.append(
                to_list_array(ids, lengths_to_offsets(list(map(len, id_lists))))
            )
        return pa.concat_arrays(chunks)


class SharedEncoder:
    """An encoder that is built lazily from a broadcast vocabulary and cached per Python worker."""

    def __init__(self, spark: SparkSession, build: Callable[[], WordEncoder]):
        self._state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = cloudpickle.loads(state["build"])()
        return state["encoder"].encode(texts)


def load_encoder(
    spark: SparkSession, path: str, literal_specials: bool = False
) -> SharedEncoder:
    """Load an encoder from a ``tokenizers`` file, which only needs to exist on the driver.

    The encoder adds no special tokens. With ``literal_specials``, special token strings in the
    input are encoded as ordinary text.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return SharedEncoder(
        spark, partial(build_encoder, tokenizer_json, literal_specials)
    )


def build_encoder(tokenizer_json: str, literal_specials: bool = False) -> WordEncoder:
    """Build an encoder from a ``tokenizers`` JSON string, with padding and truncation disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = literal_specials

    def encode_strings(strings: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    probe_ids, _ = WordEncoder(encode_strings, by_word=True).encode(
        pa.array([_PROBE_TEXT])
    )
    return WordEncoder(
        encode_strings, by_word=[probe_ids.tolist()] == encode_strings([_PROBE_TEXT])
    )


def decode_token_ids(
    ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array
) -> list[str]:
    """Decode each sequence of ids to text using ``token_bytes``. Invalid UTF-8 becomes U+FFFD."""
    data, byte_offsets = get_bytes_and_offsets(token_bytes.take(ids))
    texts = np.split(data, byte_offsets[offsets[1:]])[:-1]
    return [text.tobytes().decode(errors="replace") for text in texts]


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a known non-whitespace character."""
    data, text_offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero((data == 0x20) | (data == 0x0A))
    last, second_last, third_last = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1-E3.
    follows_word = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[follows_word]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)
