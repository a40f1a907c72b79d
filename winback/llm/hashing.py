"""Hashes of words and word sequences for whole batches of texts, in numpy.

Words are runs of characters other than ASCII white space.  The batch is one
byte array: each byte maps to a random number, numbers are weighed by powers of
an odd base, and a word's hash is the difference of two running sums, brought
to the start of the word.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
SEPARATORS = b" \t\n\v\f\r"
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SEPARATORS)] = False


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each number, another one for each ``salt``."""
    x = x + np.uint64((salt * BASE + BASE) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64), 1)
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[str], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text.

    With ``lower``, A-Z count as a-z.
    """
    encoded = [t.encode() for t in texts]
    raw = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    inside = _IN_WORD[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[lower][raw] * _powers(BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 2**64), len(raw))[starts])
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hashes, counts


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on; the last ``width`` - 1 have none."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + hashes[i:i + count]
    return mix(total, width)
