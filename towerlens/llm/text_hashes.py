"""Hashes of words, word sequences and byte strings, for whole batches of texts at once.

A string's hash is taken from running sums of its text: each byte counts with a power of an odd
number, so the difference of two sums, divided by the power at the start, depends on the bytes
between them alone. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# A random odd value for each byte; A-Z count as a-z in the second table.
BYTE_VALUES = np.random.default_rng(20240913).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LOWERED_VALUES = BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
IS_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; the longest table so far is kept."""
    if len(_powers.get(base, ())) < n:
        table = np.full(1 << max(n.bit_length(), 16), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values that spreads their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums before each byte and after the last, for ``span_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between ``starts`` and ``ends``."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def slices(texts: Sequence[str | None], chars: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about so many characters, or one long text."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= chars:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[str | None], values: np.ndarray = LOWERED_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, by default with A-Z lowered, and where each text's words
    begin (one bound more than texts). ASCII white space separates words."""
    parts = [(text or "").encode() for text in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([1, *(len(part) + 1 for part in parts)])
    return span_hashes(running_sums(data, values), starts, ends), np.searchsorted(starts, text_starts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for short arrays quicker than np.unique."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def shingle_sets(texts: Sequence[str | None], words: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words. Of a text with
    fewer words the whole is the only run; one without words has none."""
    hashes, bounds = word_hashes(texts)
    weights = powers(INVERSE, words + 1)[1:]
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i, weight in enumerate(weights):
        runs += hashes[i : i + len(runs)] * weight
    runs = mixed(runs)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= words:
            sets.append(distinct(runs[start : end - words + 1]))
        elif end > start:
            sets.append(mixed(np.sum(hashes[start:end] * weights[: end - start], keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(runs[:0])
    return sets
