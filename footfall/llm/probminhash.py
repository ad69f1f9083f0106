"""Weighted word shingles, their ProbMinHash signatures and their exact similarity, inside tasks.

A shingle's weight is the number of times that it occurs. The similarity is the *probability
Jaccard* index, which is the ordinary Jaccard index of the shingle sets when no shingle repeats.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    concat_ranges,
    iter_text_slices,
)

SHINGLE_WORDS = 5

_ENTRIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of several texts: text ``i`` has the entries from ``borders[i]`` on."""

    hashes: np.ndarray
    weights: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int = SHINGLE_WORDS) -> "Shingles":
        """Shingles of lower-case words. A text with fewer words, even none, is a single shingle."""
        hashes, weights = [], []
        for part in iter_text_slices(texts):
            for own in _shingles_per_text(
                Words.between_spaces(pc.utf8_lower(texts[part])), length
            ):
                distinct, counts = np.unique(own, return_counts=True)
                hashes.append(distinct)
                weights.append(counts.astype(np.int32))
        borders = np.cumsum([0, *map(len, hashes)])
        return cls(np.concatenate(hashes), np.concatenate(weights), borders)

    def fingerprints(self) -> np.ndarray:
        """128 bits per text, equal for texts with the same shingles and weights."""
        first = mix64(self.hashes + self.weights.astype(np.uint64) * GOLDEN_GAMMA)
        halves = [
            np.add.reduceat(half, self.borders[:-1])
            for half in (first, mix64(first ^ GOLDEN_GAMMA))
        ]
        return np.column_stack(halves)

    def similarities(self, text: int, others: np.ndarray) -> np.ndarray:
        """The exact probability Jaccard index of one text with each of several others."""
        entries = np.cumsum(self.borders[others + 1] - self.borders[others])
        cuts = np.flatnonzero(np.diff(entries // _ENTRIES_PER_BATCH)) + 1
        return np.concatenate(
            [self._similarities(text, some) for some in np.split(others, cuts)]
        )

    def _similarities(self, text: int, others: np.ndarray) -> np.ndarray:
        """Sum ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the shared shingles ``i``.

        Along rising ``x / y``, the maximum is the second term before ``i`` and the first after it.
        """
        own = slice(self.borders[text], self.borders[text + 1])
        sizes = self.borders[others + 1] - self.borders[others]
        entries = concat_ranges(self.borders[others], sizes)
        hashes = self.hashes[entries]
        weights = self.weights[entries]
        match = np.searchsorted(self.hashes[own][:-1], hashes)
        shared = np.flatnonzero(self.hashes[own][match] == hashes)
        pair = np.repeat(np.arange(len(others)), sizes)[shared]
        x = self.weights[own][match[shared]]
        y = weights[shared]
        order = np.lexsort((x / y, pair))
        x, y = x[order], y[order]

        def before(values: np.ndarray) -> np.ndarray:
            running = np.cumsum(values) - values
            return (
                running - running[np.searchsorted(pair, np.arange(len(others)))[pair]]
            )

        all_y = np.add.reduceat(weights, np.cumsum(sizes) - sizes)
        unshared_y = all_y - np.bincount(pair, y, len(others))
        spread = (self.weights[own].sum() - before(x)) / x + (
            unshared_y[pair] + before(y)
        ) / y
        return np.bincount(pair, 1 / spread, len(others))


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """``size`` shingles per text. The chance that two texts agree in a slot is their similarity.

    Each shingle arrives again and again, by a Poisson process whose rate is its weight, each time
    at a random slot; its hash seeds both. A slot keeps the shingle that arrives first. A shingle
    stops once it is later than every slot of its text, which for most takes a single step.
    """
    texts = len(shingles.borders) - 1
    earliest = np.full(texts * size, np.inf)
    winners = np.zeros(texts * size, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    owners = np.repeat(np.arange(texts), np.diff(shingles.borders))
    clocks, done = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(done + 1, done + 2 + done // 2, dtype=np.uint64)[:, None]
        draws = mix64(hashes + steps * GOLDEN_GAMMA)
        waits = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)
        times = clocks + np.cumsum(waits, axis=0) / weights
        slots = owners * size + ((draws.view(np.int64) & (2**24 - 1)) * size >> 24)
        np.minimum.at(earliest, slots.ravel(), times.ravel())
        step, shingle = np.nonzero(times == earliest[slots])
        winners[slots[step, shingle]] = hashes[shingle]

        active = np.flatnonzero(
            times[-1] < earliest.reshape(texts, size).max(axis=1)[owners]
        )
        hashes = hashes[active]
        weights = weights[active]
        owners = owners[active]
        clocks = times[-1][active]
        done = done + len(steps)
    return winners.reshape(texts, size)


def _shingles_per_text(words: Words, length: int) -> list[np.ndarray]:
    """Each text's shingle hashes, repeats included. Short texts are filled up with blank words."""
    room = np.maximum(words.counts, length)
    starts = np.cumsum(room) - room
    tokens = np.zeros(room.sum() + length, np.uint64)
    tokens[concat_ranges(starts, words.counts)] = words.hashes()
    combined = np.ones(room.sum(), np.uint64)
    for place in range(length):
        combined *= GOLDEN_GAMMA
        combined += tokens[place : place + len(combined)]
    hashes = mix64(combined)
    return [
        hashes[start : start + count] for start, count in zip(starts, room - length + 1)
    ]
