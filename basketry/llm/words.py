"""Words of many texts at once, found with numpy in the bytes of an Arrow column.

UTF-8 never uses a byte below 0x80 inside a longer character, so ASCII
separators can be looked up byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
#: Words end at a space or at tab, line feed, vertical tab, form feed, return.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of letters and digits: 0-9, a-z, A-Z and everything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
#: A-Z to a-z, every other byte unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


@dataclass
class Texts:
    """Some consecutive texts of a column: ``bounds[i]:bounds[i + 1]`` of ``data`` is one."""

    row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of at most ``max_bytes``, or of one longer text. Nulls are empty."""
    if not len(column):
        return
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        yield Texts(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def find_words(texts: Texts, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text (one more at the end)."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = word_bytes[texts.data]
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[texts.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, texts.bounds)


def count_words(column: pa.Array) -> np.ndarray:
    """Number of space-separated words of each text."""
    counts = [np.diff(find_words(texts)[2]) for texts in text_slices(column)]
    return np.concatenate(counts) if counts else np.empty(0, np.int64)


_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        _powers = np.full(size, _MULTIPLIER, np.uint64)
        _inverses = np.full(size, inverse, np.uint64)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)
    return _powers[:n], _inverses[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands.

    Prefix sums of ``byte * m**position`` give every word in a few passes over
    the data; equal hashes of different words are possible, so callers verify.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive word hashes, in order."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_MULTIPLIER) + words[k : k + n]
    return mix(total)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def equal_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, others: np.ndarray, other_starts: np.ndarray, other_ends: np.ndarray
) -> np.ndarray:
    """Whether each word of ``data`` has the same bytes as its partner in ``others``."""
    same = ends - starts == other_ends - other_starts
    data, others = _eights(data), _eights(others)
    open_, done = np.flatnonzero(same), 0
    while len(open_):
        rest = (ends - starts)[open_] - done
        mask = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * np.minimum(rest, 8).astype(np.uint64))
        differ = (data[starts[open_] + done] ^ others[other_starts[open_] + done]) & mask != 0
        same[open_[differ]] = False
        open_ = open_[~differ & (rest > 8)]
        done += 8
    return same


def number_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words and no others."""
    _, first, numbers = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
    if not equal_words(data, starts, ends, data, starts[first[numbers]], ends[first[numbers]]).all():
        known: dict[bytes, int] = {}
        whole = data.tobytes()
        numbers = np.array([known.setdefault(whole[a:b], len(known)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    return numbers
