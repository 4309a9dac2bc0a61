"""Sets of word shingles as sorted 64-bit hashes, made with array operations."""

from __future__ import annotations

import numpy as np

WIDTH = 5  # words in a shingle

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_WEIGHTS = np.random.default_rng(5).integers(1, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A-Z in lower case, and where each text's words begin and end."""
    parts = [t.encode().lower() for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.empty(0, dtype=np.uint64), bounds
    letters = np.flatnonzero(~space)
    first = np.searchsorted(letters, starts)
    place = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
    value = mix((place.astype(np.uint64) << np.uint64(8)) + data[letters] + np.uint64(1))
    return mix(np.add.reduceat(value, first)), bounds


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted. A text with fewer words has its whole sequence as one."""
    words, bounds = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - WIDTH + 1), dtype=np.uint64)
    for k, weight in enumerate(_WEIGHTS):
        rolled += words[k:k + len(rolled)] * weight
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= WIDTH:
            out.append(np.unique(rolled[a:b - WIDTH + 1]))
        else:
            whole = (words[a:b] * _WEIGHTS[:b - a]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(whole + np.uint64(b - a)) if b > a else words[:0])
    return out
