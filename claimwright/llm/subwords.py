"""Subword ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from string import punctuation

from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
BEYOND_LATIN_1 = re.compile("[^\x00-\xff]")


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, read once where the job is built so that executors need no copy.

    The default is the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)).read_text(encoding="utf-8")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 characters as themselves, the others from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + n) for n, b in enumerate(others)}


class RecentValues(dict):
    """Values of short texts, computed when missing; of those looked up before, the latest stay."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most // 2, {}

    def __missing__(self, text: str | bytes):
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
        if len(text) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


class SubwordEncoder:
    """Encodes texts for a tokenizer that splits at white space and drops it.

    Such a tokenizer treats each chunk between blanks or line ends on its own,
    so the ids of frequent chunks are looked up instead of computed again.  If it
    also ignores case and parts words from punctuation, Latin-1 texts are lowered
    as a whole and a new word goes to the tokenizer's model directly."""

    def __init__(self, content: str, cached_chunks: int = 800_000):
        self.tokenizer = Tokenizer.from_str(content)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.chunk_ids = RecentValues(self._chunk, cached_chunks)
        self.word_ids = RecentValues(self._latin_chunk, cached_chunks)
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = (normal is not None and normal.normalize_str("AÉ") == "aé" and parts is not None
                      and len(parts.pre_tokenize_str("ab!?")) == 2 and all(self._word(w) == self._chunk(w) for w in ("thing", "étéß")))

    def _chunk(self, chunk: str) -> bytes:
        return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _latin_chunk(self, chunk: str) -> bytes:
        if chunk.isalpha():
            return self._word(chunk)
        word = chunk.rstrip(punctuation)
        return self.word_ids[word] + self.word_ids[chunk[len(word):]] if word != chunk and word.isalpha() else self._chunk(chunk)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of the whole text."""
        ids = self.chunk_ids
        if self.plain and not BEYOND_LATIN_1.search(text):
            ids, text = self.word_ids, text.lower()
        return b"".join(map(ids.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[int, SubwordEncoder] = {}


def encoder(content: str) -> SubwordEncoder:
    """The encoder of this Python process; a reused worker keeps its chunk ids."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = SubwordEncoder(content)
    return _encoders[key]
