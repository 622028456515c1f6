"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library, with repeated words encoded once."""

from __future__ import annotations

import os

import numpy as np

VOCABULARY = "word_bpe_49k.json"
END = 1
KEPT_WORDS = 600_000
_MARK = "\0"  # encodes to one token of its own, so one call encodes many words
_encoders: dict[str, "Encoder"] = {}


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _folded(text: str) -> str:
    """``text`` in lower case where that can't change its ids: Latin-1 has no marks that combine with letters."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, for vocabularies that
    split at white space and ignore case.

    A text's ids are those of its words one after another, so each distinct word is encoded once and kept; the two
    stores of words are emptied when they hold ``KEPT_WORDS``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {}
        self.mark = self._ids(_MARK)
        assert len(self.mark) == 1, "the vocabulary has no single token for the mark between words"

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _add(self, known: dict[str, bytes], words: list[str]) -> None:
        if words:
            ids = self._ids(f" {_MARK} ".join(words))
            cuts = np.flatnonzero(ids == self.mark[0])
            for word, a, b in zip(words, [0, *(cuts + 1)], [*cuts, len(ids)], strict=True):
                known[word] = ids[a:b].tobytes()

    def _learn(self, words: set[str]) -> None:
        """Split ASCII letters from the punctuation after them: case and punctuation multiply words, not stems."""
        split, whole = {}, []
        for w in words:
            stem = w.rstrip(".,;:!?#$%&*")
            if stem and stem.isascii() and stem.isalpha():
                split[w] = stem.lower(), w[len(stem):]
            elif _MARK in w:
                self.words[w] = self._ids(w).tobytes()
            else:
                whole.append(w)
        if len(self.stems) > KEPT_WORDS:
            self.stems = {}
        parts = {p for pair in split.values() for p in pair if p}
        self._add(self.stems, [p for p in parts if p not in self.stems])
        for w, (stem, rest) in split.items():
            self.words[w] = self.stems[stem] + (self.stems[rest] if rest else b"")
        self._add(self.words, whole)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` (null: empty), then the end id."""
        words = _folded(text or "").replace("\n", " ").split(" ")
        if new := set(words).difference(self.words):
            if len(self.words) > KEPT_WORDS:
                self.words, new = {"": b""}, set(words) - {""}
            self._learn(new)
        return np.frombuffer(b"".join([*map(self.words.__getitem__, words), END.to_bytes(4, "little")]), np.uint32)


def encoder(path: str) -> Encoder:
    """The Python worker's encoder for a vocabulary file, loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
