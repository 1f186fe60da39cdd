"""Words of many texts at once: hashes computed with numpy over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Words are what stands between space, tab, line feed, vertical tab, form feed and carriage return.
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
# A fixed 64-bit value for each byte, 0 for white space; letters count in lower case.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2 ** 63, 256, dtype=np.uint64)[LOWER] * IN_WORD
STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's bytes and row offsets, in slices of whole texts of about ``most`` bytes; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # text i has words offsets[i] to offsets[i + 1]
    sums: np.ndarray     # running sums of the bytes' values, one more than there are bytes

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix(self.sums[ends] - self.sums[self.starts])

    def texts(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> Words:
    """Split every text of a slice into words; ``in_word`` tells which of the 256 bytes can be part of one."""
    inside = in_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (border | ~before))
    ends = np.flatnonzero(before & (border | ~after))
    # A byte counts with its place in the word, so that equal words have equal sums.
    place = np.arange(len(data))
    lengths = ends - starts
    at = np.repeat(starts, lengths)
    place = place[inside] - at
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, STEP, np.uint64))
    values = np.zeros(len(data) + 1, np.uint64)
    values[1:][inside] = BYTE_VALUES[data[inside]] * powers[place]
    return Words(starts, ends, np.searchsorted(starts, offsets), np.cumsum(values, dtype=np.uint64))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the text each belongs to.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    own, texts = words.hashes(), words.texts()
    counts = np.diff(words.offsets)
    last = np.repeat(words.offsets[1:], counts)
    here = np.arange(len(own))
    total = np.zeros(len(own), np.uint64)
    for k in range(size):
        there = here + k
        present = there < last
        total[present] = mix(total[present] * STEP + own[there[present]] + np.uint64(k + 1))
    first = here == np.repeat(words.offsets[:-1], counts)
    whole = (here + size <= last) | (first & np.repeat(counts < size, counts))
    return total[whole], texts[whole]
