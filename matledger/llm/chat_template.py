"""Chat turn markers, with escaping to prevent marker injection from message text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format consisting of ``begin``, the role, ``separator``, the text and ``end``.

    Within roles and texts, markers and the ``reserved`` strings of other common templates are
    escaped by inserting a backslash after their first character. Sequences that already look
    escaped are escaped again, which makes escaping reversible.
    """

    begin: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars, suffixes = self._controls()
        if (
            len(set(self.markers)) < 3
            or not all(suffixes)
            or set("".join(suffixes)) & {*first_chars, "\\"}
        ):
            raise ValueError(
                "Control strings must differ, and none may hold the start of one"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.begin, self.separator, self.end

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_pattern(r"\\"), "$1")

    def parse(self, turn: Column) -> tuple[Column, Column]:
        """Parse a formatted turn into its original role and text."""
        inner = F.substring_index(F.substring_index(turn, self.end, 1), self.begin, -1)
        role, text = (
            F.substring_index(inner, self.separator, side) for side in (1, -1)
        )
        return self.unescape(role), self.unescape(text)

    def _controls(self) -> tuple[str, list[str]]:
        controls = (*self.markers, *self.reserved)
        return "".join(control[:1] for control in controls), [
            control[1:] for control in controls
        ]

    def _control_pattern(self, escape_pattern: str) -> str:
        first_chars, suffixes = self._controls()
        return rf"([{re.escape(first_chars)}]){escape_pattern}(?=\\*+(?:{'|'.join(map(re.escape, suffixes))}))"
