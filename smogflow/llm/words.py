"""Fast exact word work on UTF-8 text: token ids and shingle hashes.

White space is the six ASCII characters; everything else belongs to a word.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_store: dict[Hashable, Any] = {}


def kept(name: Hashable, make: Callable[[], Any]) -> Any:
    """A store of this process, kept from task to task until another one is asked for.

    Python workers live on from job to job, so each holds one store at a time.
    """
    if name not in _store:
        _store.clear()
        _store[name] = make()
    return _store[name]


class WordEncoder(dict):
    """Token ids of whole texts, as bytes of little-endian unsigned 32-bit numbers.

    For a tokenizer that drops white space and splits at it, the ids of a text
    are those of its words in order.  So each distinct word is encoded once and
    kept; at ``limit`` words the store starts anew, which bounds its memory.
    """

    def __init__(self, path: str, limit: int = 1_500_000) -> None:
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit

    def __missing__(self, word: bytes) -> bytes:
        stem = word[:-1]
        if word[-1:] in (b".", b",") and stem.isalnum():  # closing marks are tokens of their own
            ids = self[stem] + self[word[-1:]]
        elif word.isalpha():  # lower-case ASCII letters pass the normaliser unchanged
            ids = _pack(t.id for t in self.tokenizer.model.tokenize(word.decode()))
        else:
            ids = _pack(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > self.limit:
            self.clear()
        # The marks of the vocabulary, such as <|endoftext|>, count in lower case only.
        words = [w if b"<|" in w else w.lower() for w in text.split()] if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


def _pack(ids) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return kept(("token ids", path), lambda: WordEncoder(path))


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


_RNG = np.random.Generator(np.random.PCG64(20_240_229))
_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return (x ^ (x >> np.uint64(29))) * _STEP ^ (x >> np.uint64(32))


def word_hashes(text: bytes, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of every word, A-Z taken as a-z unless ``fold`` is false."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], ~_SPACE.take(data), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Sums of code * base^position, brought back to position 0 by the inverse power.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((_FOLDED if fold else _CODES).take(data) * _power_table(len(data)), dtype=np.uint64)))
    return _mix((sums[ends] - sums[starts]) * _inverse_table(len(data))[starts] + (ends - starts).astype(np.uint64))


@functools.lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)


def _power_table(n: int) -> np.ndarray:
    return _tables(1 << max(16, (n - 1).bit_length()))[0][:n]


def _inverse_table(n: int) -> np.ndarray:
    return _tables(1 << max(16, (n - 1).bit_length()))[1][:n]


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words has one: the whole sequence.  Without words it has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    total = words[:last].copy()
    for k in range(1, width):
        total = total * _STEP + words[k : last + k]
    total = np.sort(_mix(total + np.uint64(width)))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
