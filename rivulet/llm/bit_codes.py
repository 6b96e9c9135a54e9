"""One-bit codes of rotated vectors, and the limits that they set to inner products."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_PLANES = 8  # bits of each component of a rotated query
_SLACK = 1e-9  # room for the rounding of sums, relative to the vectors' lengths


def code_bits(dimensions: int) -> int:
    """Bits of a code: a power of two, 64 at least."""
    return max(64, 1 << max(0, dimensions - 1).bit_length())


def rotated(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Turn the rows by a fixed rotation that spreads every component over all others.

    Twice, components get fixed random signs and go through a Walsh-Hadamard transform. Lengths and
    inner products stay as they are.
    """
    bits = code_bits(vectors.shape[1])
    turned = np.zeros((len(vectors), bits))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (2, bits))
    for flips in signs:
        turned *= flips
        width = 1
        while width < bits:
            pairs = turned.reshape(len(turned), bits // (2 * width), 2, width)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            width *= 2
        turned = turned.reshape(len(vectors), bits) / np.sqrt(bits)
    return turned


class Codes(NamedTuple):
    """The signs of rotated vectors, how far each vector points along its signs, and what is left."""

    bits: np.ndarray  # rows of 64-bit words
    along: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        turned = rotated(vectors)
        along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
        rest = np.sqrt(np.maximum(0, (turned**2).sum(axis=1) - along**2))
        return cls(np.packbits(turned >= 0, axis=1, bitorder="little").view(np.uint64), along, rest)


class Query(NamedTuple):
    """A rotated query, rounded to whole steps whose bits are kept as planes."""

    planes: np.ndarray
    ones: np.ndarray
    step: float
    lost: float  # length of what rounding took away
    length: float

    @classmethod
    def of(cls, vector: np.ndarray) -> Query:
        turned = rotated(vector[None])[0]
        half = 1 << (_PLANES - 1)
        step = max(float(np.abs(turned).max()) / (half - 1), 1e-300)
        whole = np.rint(turned / step).astype(np.int64)
        planes = (((whole + half)[None] >> np.arange(_PLANES)[:, None]) & 1).astype(np.uint8)
        packed = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
        lost = float(np.linalg.norm(turned - whole * step))
        return cls(packed, planes.sum(axis=1, dtype=np.int64), step, lost, float(np.linalg.norm(turned)))

    def limits(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each coded vector can have with the query.

        Counting common bits gives the query's product with a vector's signs. The vector's part
        along its signs follows from that; by the Cauchy-Schwarz inequality, the rest adds no more
        than its length times that of the query's part across the signs.
        """
        bits = codes.bits.shape[1] * 64
        total = np.zeros(len(codes.bits), np.int64)
        for power, (plane, ones) in enumerate(zip(self.planes, self.ones, strict=True)):
            common = np.bitwise_count(codes.bits & plane).sum(axis=1, dtype=np.int64)
            total += (2 * common - ones) << power
        positive = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
        total -= (2 * positive - bits) << (_PLANES - 1)
        product = total * (self.step / np.sqrt(bits))
        across = np.sqrt(np.maximum(0, self.length**2 - np.maximum(0, np.abs(product) - self.lost) ** 2))
        room = codes.along * self.lost + codes.rest * across
        room += _SLACK * self.length * (codes.along + codes.rest) + _SLACK
        return codes.along * product - room, codes.along * product + room
