"""Elias-Fano coding of ascending integers.

Each value is split: its low bits are stored as they are, its high bits as the distance between
one-bits in a bit vector. That takes about 2 + log2(span / count) bits a value. Positions of every
256th one-bit make single values readable without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<QqBQ")
STEP = 256


def encode(values: np.ndarray) -> bytes:
    """Code of ascending 64-bit ``values``; equal neighbours are allowed."""
    values = np.asarray(values, np.int64)
    count = len(values)
    least = int(values[0]) if count else 0
    gaps = values.astype(np.uint64) - np.uint64(least % (1 << 64))
    span = int(gaps[-1]) if count else 0
    low_bits = max(0, (span // max(count, 1)).bit_length() - 1)
    lows = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    highs = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    highs[ones] = 1
    return b"".join(
        (
            HEAD.pack(count, least, low_bits, len(highs)),
            ones[::STEP].astype("<u4" if len(highs) < 1 << 32 else "<u8").tobytes(),
            np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(highs, bitorder="little").tobytes(),
        )
    )


class EliasFano:
    """Reads a code made by :func:`encode`, one value or all."""

    def __init__(self, code: bytes):
        self.count, self.least, self.low_bits, bits = HEAD.unpack_from(code)
        at, sampled = HEAD.size, -(-self.count // STEP)
        self.samples = np.frombuffer(code, "<u4" if bits < 1 << 32 else "<u8", sampled, at)
        at += self.samples.nbytes
        self.lows = np.frombuffer(code, np.uint8, -(-self.count * self.low_bits // 8), at)
        self.highs = np.frombuffer(code, np.uint8, -(-bits // 8), at + len(self.lows))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        """Select: start at the nearest sampled one-bit and count on from there."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        start, skip = int(self.samples[index // STEP]), index % STEP
        byte, seen = start // 8, 0
        current = int(self.highs[byte]) >> (start % 8) << (start % 8)
        while seen + current.bit_count() <= skip:
            seen += current.bit_count()
            byte += 1
            current = int(self.highs[byte])
        for _ in range(skip - seen):
            current &= current - 1
        one = 8 * byte + (current & -current).bit_length() - 1
        first = index * self.low_bits
        low = int.from_bytes(self.lows[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little") >> (first % 8)
        return self.least + ((one - index) << self.low_bits) + (low & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.highs, bitorder="little"))[: self.count]
        gaps = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(self.lows, count=self.count * self.low_bits, bitorder="little").reshape(-1, self.low_bits)
            gaps += bits.astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return (gaps + np.uint64(self.least % (1 << 64))).astype(np.int64)
