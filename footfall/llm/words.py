"""The words of many texts at once, as arrays of byte positions and hashes.

These helpers run inside tasks. They work on the bytes of an Arrow batch, a slice at a time, and
make no Python object per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
# 2**64 over the golden ratio, whose multiples are spread evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bound the memory of the work on them."""
    lengths = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.cumsum(lengths) - lengths
    runs = max(round(lengths.sum() / size), 1)
    cuts = np.flatnonzero(np.diff(starts * runs // max(lengths.sum(), 1))) + 1
    for first, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(first, end)


def text_bytes(texts: pa.Array, ending: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, each followed by ``ending``, and the borders between the texts."""
    ended = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", ending
    )
    _, offsets, data = ended.buffers()
    borders = np.frombuffer(offsets, np.int32, len(ended) + 1)
    return np.frombuffer(data, np.uint8, borders[-1]), borders


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(owners: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    """One list per row, from values that are sorted by the row that owns them."""
    offsets = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Each text has ``counts`` of them, in order."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """The runs of characters other than ASCII white space."""
        data, borders = text_bytes(texts)
        return cls.where(~IS_SPACE.take(data), data, borders)

    @classmethod
    def where(
        cls, in_word: np.ndarray, data: np.ndarray, borders: np.ndarray
    ) -> "Words":
        """The runs of marked bytes. The last byte of a text must not be marked."""
        changes = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = changes[0::2].copy()
        ends = changes[1::2].copy()
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return cls(padded, starts, ends, np.diff(np.searchsorted(starts, borders)))

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def leading_bytes(self, count: int) -> np.ndarray:
        """Up to eight first bytes of each word, as one number."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, count))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(8) + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(long), further)
        rest = self._read(
            self.starts[word] + skipped, np.minimum(lengths[word] - skipped, 8)
        )
        np.add.at(
            hashes, word, mix64(mix64(rest) + skipped.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes

    def _read(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        eight_from_each = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return eight_from_each[places] & _LOW_BYTE_MASKS[counts]


def hash_ngrams(
    tokens: np.ndarray, owners: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``n`` tokens within a text, and the texts that own them."""
    count = max(len(tokens) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for place in range(n):
        combined *= GOLDEN_GAMMA
        combined += tokens[place : place + count]
    within = owners[:count] == owners[n - 1 :]
    return mix64(combined[within]), owners[:count][within]
