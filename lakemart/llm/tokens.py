"""Token ids of many texts with a tokenizer file, one cached word at a time.

The tokenizers used here never merge a visible character with the white space
after it, or a letter or digit with the full stop or comma after it, so a text's
ids are those of its pieces cut at such breaks. Pieces repeat far more often
than texts do: each worker encodes a new piece once and looks the others up. New
pieces that are a plain word go to the tokenizer's model directly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import numpy as np
from tokenizers import Tokenizer

_CUT = re.compile(r"(?=[ \n.,])(?:(?<=[^\W_])|(?<=\S)(?=[ \n]))")
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
_WORD = re.compile(f" [{_LETTERS}]+")
_KNOWN_PIECES = 900_000
_TEXTS_AT_ONCE = 200
_ENCODERS: dict[int, Encoder] = {}


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Ids of texts under one tokenizer definition. Special tokens' names in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.start, self.letters = self._spelling()
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> Encoder:
        """The encoder of this worker process for the definition."""
        key = hash(definition)
        if key not in _ENCODERS:
            _ENCODERS[key] = cls(definition)
        return _ENCODERS[key]

    def _spelling(self) -> tuple[str, dict[int, str] | None]:
        """How the model spells the space before a word and each letter; none if words need the whole tokenizer."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or any(_WORD.fullmatch(f" {token.content.strip()}")
                                   for token in self.tokenizer.get_added_tokens_decoder().values()):
            return "", None

        def spelt(text: str) -> str:
            return "|".join(word for word, _ in splitter.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text))

        word = spelt(" a")
        letters = {ord(c): spelt(f" a{c}").removeprefix(word) for c in _LETTERS}
        start = word.removesuffix(letters[ord("a")])
        return start, letters if spelt(f" {_LETTERS}") == start + _LETTERS.translate(letters) else None

    def _learn(self, new: set[str]) -> None:
        """Encode pieces not known yet."""
        words = list(filter(_WORD.fullmatch, new)) if self.letters else []
        spell = self.tokenizer.model.tokenize
        for piece in words:
            found = spell(self.start + piece[1:].translate(self.letters))
            self.known[piece] = pack("<%dI" % len(found), *[token.id for token in found])
        others = list(new.difference(words))
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text (none for a null), as unsigned 32-bit integers."""
        for first in range(0, len(texts), _TEXTS_AT_ONCE):
            cut = [_CUT.split(text or "") for text in texts[first:first + _TEXTS_AT_ONCE]]
            if len(self.known) > _KNOWN_PIECES:
                self.known.clear()
            self._learn(set().union(*cut).difference(self.known))
            for pieces in cut:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")
