"""Golomb-Rice codes of ascending integers.

The gaps between neighbours are coded: their low ``gap_bits`` bits as they are,
the rest in unary.  With gap_bits near the logarithm of the mean gap, a number
takes about gap_bits + 2 bits.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes]:
    """gap_bits and the codes of an ascending uint64 array that isn't empty; the
    first value counts as a gap from 0 and is stored whole."""
    gaps = np.diff(values)
    gap_bits = int(gaps.mean()).bit_length() if len(gaps) else 0
    unary = np.zeros(int((gaps >> np.uint64(gap_bits)).sum()) + len(gaps), dtype=np.uint8)
    unary[np.cumsum((gaps >> np.uint64(gap_bits)).astype(np.int64) + 1) - 1] = 1
    low = gaps[:, None] >> np.arange(gap_bits, dtype=np.uint64) & np.uint64(1)
    packed = np.packbits(np.concatenate([low.astype(np.uint8).ravel(), unary]))
    return gap_bits, values[:1].tobytes() + packed.tobytes()


def decode(count: int, gap_bits: int, codes: bytes) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    first = np.frombuffer(codes, dtype=np.uint64, count=1)
    bits = np.unpackbits(np.frombuffer(codes, dtype=np.uint8, offset=8))
    split = (count - 1) * gap_bits
    low = bits[:split].reshape(count - 1, gap_bits).astype(np.uint64)
    low = (low << np.arange(gap_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    ends = np.flatnonzero(bits[split:])
    high = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    return np.cumsum(np.concatenate([first, (high << np.uint64(gap_bits)) + low]), dtype=np.uint64)
