"""Hashes of words and word runs for whole batches of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything but letters and digits; bytes of other alphabets count as letters.
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A random number for each byte; capital ASCII letters share that of the small ones.
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[str], letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in order, and the number of words of each text.

    Words are separated by white space, or with ``letters_only`` also by
    punctuation; capital ASCII letters count as small ones.
    """
    lengths = [len(t.encode()) for t in texts]
    blob = np.frombuffer("\n".join(texts).encode(), np.uint8)
    if not len(blob):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    space = (_NO_LETTER if letters_only else _SPACE)[blob]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    size = 1 << int(len(blob)).bit_length()
    values = _BYTE[blob] * powers(BASE, size)[: len(blob)]
    values[space] = 0
    words = mix(np.add.reduceat(values, starts) * powers(INVERSE, size)[starts])
    text_ends = np.cumsum(np.array(lengths) + 1)
    return words, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for the run of ``size`` words that starts at each word, as far as there are enough words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + n]
    return mix(total)


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and the number of the text that each belongs to.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words, per_text = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), per_text)
    runs = run_hashes(words, size)
    whole = text[: len(runs)] == text[size - 1 :] if len(runs) else np.zeros(0, bool)
    hashes, owner = [runs[whole]], [text[: len(runs)][whole]]
    first = np.cumsum(per_text) - per_text
    for n in range(1, size):
        short = np.flatnonzero(per_text == n)
        total = np.full(len(short), n, np.uint64)
        for k in range(n):
            total = total * np.uint64(BASE) + words[first[short] + k]
        hashes.append(mix(total))
        owner.append(short)
    return np.concatenate(hashes), np.concatenate(owner)


#: Positions that 24 bits can tell apart.
_POSITIONS = 1 << 24


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes, the position of the smallest, the first of equal ones.

    Hashes are compared by their upper 40 bits; the lower ones carry the
    position, so longer arrays are taken in overlapping pieces.
    """
    if len(hashes) > _POSITIONS:
        step = _POSITIONS - width + 1
        return np.concatenate([window_minima(hashes[at : at + _POSITIONS], width) + at for at in range(0, len(hashes) - width + 1, step)])
    least = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
    have = 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return (least & np.uint64(0xFFFFFF)).astype(np.int64)
