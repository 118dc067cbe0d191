"""Hashed words of whole texts, vectorised over bytes.

Words are maximal runs of bytes outside space and ``\\x09-\\x0D``, with A-Z lower-cased. Both rules
touch ASCII bytes only, so they are exact on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PIECE_BYTES = 1 << 18  # texts are hashed in pieces of about this size, so memory stays bounded
PIECE_TEXTS = 1 << 15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every bit depends on every other (murmur3's finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


def _powers(n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, _BASE | np.uint64(1)), dtype=np.uint64)])


_POWERS = _powers(64)


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in data, and the byte at which it starts."""
    raw = np.frombuffer(data, np.uint8)
    word = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    codes = _CODES[raw[word[1:-1]]]
    firsts = np.cumsum(lengths) - lengths
    codes *= powers[np.arange(len(codes)) - np.repeat(firsts, lengths)]
    return mix(np.add.reduceat(codes, firsts)), starts


def _cut(data: bytes) -> Iterator[bytes]:
    """Pieces of a very long text, cut at spaces only."""
    at = 0
    while len(data) - at > 2 * PIECE_BYTES:
        end = max(data.rfind(b" ", at, at + PIECE_BYTES), data.rfind(b"\n", at, at + PIECE_BYTES))
        if end <= at:
            break  # one endless word: hash it whole
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: the hashes of all their words, and the number of words of each text.

    A missing text has no words. Every text belongs to exactly one run, and runs keep the order.
    """
    held: list[bytes] = []
    size = 0

    def flush() -> tuple[np.ndarray, np.ndarray]:
        hashes, starts = _hash_piece(b"\n".join(held))
        ends = np.cumsum([len(x) + 1 for x in held])
        return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)

    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if len(data) > 2 * PIECE_BYTES:
            if held:
                yield flush()
                held, size = [], 0
            hashes = np.concatenate([_hash_piece(x)[0] for x in _cut(data)])
            yield hashes, np.array([len(hashes)])
            continue
        held.append(data)
        size += len(data)
        if size >= PIECE_BYTES or len(held) >= PIECE_TEXTS:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: their sets of ``width``-word shingles, one after another, and each set's size.

    Shingles are 48-bit hashes, distinct and ascending within a set. A text with fewer words is one
    shingle, its whole sequence; a text without words has the empty set.
    """
    for words, counts in word_hashes(texts):
        owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        ends = np.cumsum(counts)
        span = max(len(words) - width + 1, 0)
        rolled = words[:span].copy()
        for i in range(1, width):
            rolled = rolled * _POWERS[1] + words[i : i + span]
        whole = owner[:span] == owner[width - 1 :] if span else np.empty(0, bool)
        keys = [(owner[:span][whole] << np.uint64(48)) | (mix(rolled[whole]) >> np.uint64(16))]
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            value = np.uint64(counts[i])
            for word in words[ends[i] - counts[i] : ends[i]]:
                value = np.bitwise_xor(np.multiply(value, _POWERS[1], dtype=np.uint64), word)
            keys.append((np.array([i], np.uint64) << np.uint64(48)) | (mix(np.array([value])) >> np.uint64(16)))
        keys = np.unique(np.concatenate(keys))
        sizes = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(counts))
        yield keys & np.uint64((1 << 48) - 1), sizes
