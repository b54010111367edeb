"""Wavelet matrices: sequences of small integers with random access, counting and lookup.

The sequence is stored as one bit-plane for each bit of its largest value, from the highest. After
each plane the sequence is parted stably, zeros first. With the number of ones before
any place of a plane at hand (rank), a value can be read, counted or found without decoding the rest.
"""

from __future__ import annotations

import io
import struct

import numpy as np
import zstandard

MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, n: int, planes: list[np.ndarray]):
        """``planes`` hold the bits in 64-bit words, lowest bit first; the first is the highest bit."""
        self.n, self.planes = n, planes
        self.before = [np.append(0, np.cumsum(np.bitwise_count(p), dtype=np.int64)) for p in planes]
        self.zeros = [n - int(b[-1]) for b in self.before]

    @classmethod
    def build(cls, values: np.ndarray, n_planes: int) -> WaveletMatrix:
        planes = []
        for shift in range(n_planes - 1, -1, -1):
            ones = (values >> values.dtype.type(shift)) & values.dtype.type(1) != 0
            bits = np.packbits(ones, bitorder="little")
            planes.append(np.pad(bits, (0, -len(bits) % 8)).view(np.uint64))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), planes)

    def _ones(self, plane: int, at: int) -> int:
        """How many ones stand before a place of the plane."""
        word, bit = divmod(at, 64)
        part = int(self.planes[plane][word]) & ((1 << bit) - 1) if bit else 0
        return int(self.before[plane][word]) + part.bit_count()

    def access(self, at: int) -> int:
        """The value at a place."""
        value = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[at // 64]) >> at % 64 & 1
            ones = self._ones(k, at)
            at = self.zeros[k] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` among the first ``end`` places stand after the last plane."""
        low = 0
        for k in range(len(self.planes)):
            ones = self._ones(k, low), self._ones(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                low, end = self.zeros[k] + ones[0], self.zeros[k] + ones[1]
            else:
                low, end = low - ones[0], end - ones[1]
        return low, end

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before a place."""
        low, high = self._range(value, end)
        return high - low

    def select(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of ``value``, counted from 0; -1 if there are fewer."""
        low, high = self._range(value, self.n)
        if not 0 <= k < high - low:
            return -1
        at = low + k
        for plane in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[plane]
            at = self._nth(plane, at - self.zeros[plane] if one else at, one)
        return at

    def _nth(self, plane: int, k: int, one: bool) -> int:
        before = self.before[plane] if one else np.arange(len(self.before[plane])) * 64 - self.before[plane]
        word = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][word:word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits == one)[k - int(before[word])])

    def values(self, dtype: type = np.uint32) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        values = np.zeros(self.n, dtype)
        for k in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[k].view(np.uint8), count=self.n, bitorder="little").view(bool)
            parted = values
            values = np.empty(self.n, dtype)
            values[~ones], values[ones] = parted[:self.zeros[k]], parted[self.zeros[k]:]
            values |= ones.astype(dtype) << dtype(len(self.planes) - 1 - k)
        return values

    def dump(self) -> bytes:
        """The planes, each compressed, with their sizes."""
        out = io.BytesIO()
        packed = [zstandard.compress(p.tobytes(), 1) for p in self.planes]
        out.write(MAGIC + struct.pack(f"<QI{len(packed)}Q", self.n, len(packed), *map(len, packed)))
        for part in packed:
            out.write(part)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        n, n_planes = struct.unpack_from("<QI", data, 4)
        sizes = struct.unpack_from(f"<{n_planes}Q", data, 16)
        at, planes = 16 + 8 * n_planes, []
        for size in sizes:
            planes.append(np.frombuffer(zstandard.decompress(data[at:at + size]), np.uint64))
            at += size
        return cls(n, planes)
