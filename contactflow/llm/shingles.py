"""Word shingles of whole texts as sets of 64-bit hashes, and parity sketches of such sets."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_SMALLEST_SKETCH_BITS = 256


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words in a UTF-8 text, A-Z lower-cased.

    Words are separated by ASCII white space. A shorter text has one shingle, its whole word
    sequence; a text without words has none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    rolled = np.full(len(tokens) - width + 1, width, np.uint64)
    for offset in range(width):
        rolled = rolled * _MULTIPLIER + hashes[offset : offset + len(rolled)]
    return np.unique(mix(rolled))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One parity bit per position; each shingle flips the bit that its hash names.

    The sketch has at least four bits for each member of the set. Sketches of two sets differ in
    at most as many bits as there are shingles in only one of the sets.
    """
    bits = max(_SMALLEST_SKETCH_BITS, 1 << (4 * len(shingles)).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch with ``size`` bytes: longer ones are folded by XOR, which keeps the bound."""
    whole = np.frombuffer(sketch, np.uint64)
    return np.bitwise_xor.reduce(whole.reshape(-1, size // 8), axis=0)


def sketch_distance(one: bytes, other: bytes) -> int:
    """Lower bound of the number of shingles that only one of the two sets has."""
    size = min(len(one), len(other))
    return int(np.bitwise_count(folded(one, size) ^ folded(other, size)).sum())
