"""Hashes of words and word sequences, computed with numpy over whole Arrow batches.

A word is a run of bytes other than ASCII white space. Texts arrive as UTF-8 bytes, so a text of
any length or content is handled and nothing is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are joined up to about this many bytes before they are hashed, to stay in CPU caches.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_LANES = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
                   0x1D8E4E27C47D124F], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, for the longest piece so far."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) <= n:
            size = 1 << (n + 1).bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))


def _piece_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in ``data``."""
    codes = np.frombuffer(data, dtype=np.uint8)
    _Powers.reach(len(codes))
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[codes]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[codes] * _Powers.up[:len(codes)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """The 64-bit hash of every word of one text, in order."""
    parts, at = [], 0
    while len(text) - at > 4 * PIECE_BYTES:
        # Cut long texts at white space, so that temporary arrays stay small.
        end = at + PIECE_BYTES
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        parts.append(_piece_hashes(text[at:end])[1])
        at = end
    parts.append(_piece_hashes(text[at:])[1])
    return np.concatenate(parts)


def each_word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """``word_hashes`` of each text; short texts are hashed together."""
    at = 0
    while at < len(texts):
        if len(texts[at]) >= PIECE_BYTES:
            yield word_hashes(texts[at])
            at += 1
            continue
        size, end = 0, at
        while end < len(texts) and size < PIECE_BYTES and len(texts[end]) < PIECE_BYTES:
            size += len(texts[end]) + 1
            end += 1
        group = texts[at:end]
        starts, hashes = _piece_hashes(b"\n".join(group))
        offsets = np.cumsum([0] + [len(t) + 1 for t in group])
        yield from np.split(hashes, np.searchsorted(starts, offsets[1:-1]))
        at = end


def closing_mark(word: bytes) -> bytes:
    """The comma or full stop that ends a word right after a letter or digit, or nothing."""
    return word[-1:] if word[-1:] in (b",", b".") and word[-2:-1].isalnum() else b""


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + n] * _lane(k)
    return mix(total)


def _lane(k: int) -> np.uint64:
    return _LANES[k] if k < len(_LANES) else mix(np.array([k], dtype=np.uint64))[0] | np.uint64(1)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted set of hashed runs of ``width`` words; a shorter text is one run, or none."""
    if 0 < len(words) < width:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, width))
