"""Vectorised hashing of the words of many texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ASCII capitals count as small letters. Words are
hashed for a whole batch at once from prefix sums over its bytes: with an odd
base r, the sum of value(byte) * r^position over a word, divided by r^start,
does not depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = (9, 10, 11, 12, 13, 32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_SPACE = np.isin(np.arange(256), SPACES)
FOLDED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
BYTE_VALUE = mixed(FOLDED.astype(np.uint64) * np.uint64(BASE) + np.uint64(1))


class Powers:
    """Powers of the base and of its inverse modulo 2^64, as far as needed so far."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def _hash_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of ``data``, which ends in a space."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[raw], prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    up, down = Powers.upto(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[raw] * up[:len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def _cut(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end at white space."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        end = max(text.rfind(b" ", at, at + PIECE_BYTES), text.rfind(b"\n", at, at + PIECE_BYTES))
        if end <= at:
            following = [p for p in (text.find(bytes([s]), at + PIECE_BYTES) for s in SPACES) if p >= 0]
            if not following:
                break
            end = min(following)
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """One array of unsigned 64-bit word hashes, in text order, for each text (null: empty)."""
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if group:
            hashes, starts = _hash_bytes(b" ".join(group) + b" ")
            ends = np.cumsum([len(t) + 1 for t in group])
            yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if size + len(data) > PIECE_BYTES and group:
            yield from flush()
            group, size = [], 0
        if len(data) > PIECE_BYTES:
            yield np.concatenate([_hash_bytes(piece + b" ")[0] for piece in _cut(data)])
        else:
            group.append(data)
            size += len(data) + 1
    yield from flush()


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A shorter text has one shingle, its whole sequence; no words, none.
    """
    if not len(words):
        return words
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i:len(words) - n + 1 + i]
    return np.unique(mixed(total))
