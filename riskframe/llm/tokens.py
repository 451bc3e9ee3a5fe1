"""Tokenizing with public tokenizer files inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

CACHED_WORDS = 1_500_000
MARKS = b".,;:!?"

#: The byte-level alphabet: printable Latin-1 characters stand for themselves, the other
#: bytes for the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
ALPHABET = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=2)
def _loaded(definition: str):
    """The tokenizer and its word cache, kept for all tasks of a Python worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer, {}


class WordTokenizer:
    """A lower-casing byte-level BPE tokenizer that drops white space, so that a text's ids
    are those of its words.

    The definition is read once where the job is planned and travels with the job; workers
    need no file. Each distinct word is tokenized once per worker, for as long as the cache
    of ``CACHED_WORDS`` words holds it.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers; none for null.

        Bytes split at ASCII white space only, which every such tokenizer drops.
        """
        tokenizer, cache = _loaded(self.definition)
        if len(cache) > CACHED_WORDS:
            cache.clear()
        out = []
        for i in range(0, len(texts), 1000):
            words = [text.split() if text else [] for text in texts[i:i + 1000]]
            self._learn(set().union(*words).difference(cache), tokenizer, cache)
            out += [b"".join(map(cache.__getitem__, split)) for split in words]
        return out

    @staticmethod
    def _learn(words: set[bytes], tokenizer, cache: dict[bytes, bytes]) -> None:
        """Latin words, with or without marks behind them, go straight to the BPE model;
        normalizing and splitting would leave them as they are."""
        model, marks, others = tokenizer.model, {b"": b""}, []
        for word in words:
            stem = word.rstrip(MARKS)
            letters = stem.lower()
            text = letters.decode().lower()
            if not text.isalpha() or not text.isascii() and max(text) >= "ɐ":
                others.append(word)
                continue
            ids = cache.get(letters)
            if ids is None:
                if not text.isascii():
                    text = text.encode().decode("latin-1").translate(ALPHABET)
                ids = cache[letters] = array("I", [token.id for token in model.tokenize(text)]).tobytes()
            if len(stem) < len(word):
                behind = word[len(stem):]
                if behind not in marks:
                    marks[behind] = array("I", tokenizer.encode(behind.decode(), add_special_tokens=False).ids).tobytes()
                ids += marks[behind]
            cache[word] = ids
        for word, found in zip(others, tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            cache[word] = array("I", found.ids).tobytes()
