"""Sentence splitting and word tokenization for free text in any script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"


def split_sentences(text: Column) -> Column:
    """Split text on sentence-ending punctuation and line breaks."""
    return F.split(text, r"[.!?。\n]+")


def words(text: Column) -> Column:
    """Return the distinct lowercased alphanumeric tokens in order of first occurrence."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    )


def whole_phrase_pattern(phrase: Column) -> Column:
    """Build a regex that matches the literal phrase when no letter or digit is adjacent to it."""
    escaped_phrase = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    return F.format_string(
        f"(?<!{_WORD_CHAR_PATTERN})%s(?!{_WORD_CHAR_PATTERN})", escaped_phrase
    )
