"""Words, lines and their hashes for many texts at once, as NumPy arrays.

Operators read Arrow batches inside Spark tasks. `slices` cuts a batch into runs
of whole texts of bounded size, so that the arrays below stay small whatever the
batch holds; only a single text longer than the bound makes a larger slice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import xxhash

SLICE_CHARS = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
NEWLINE = 10
#: Spans of more characters are hashed one by one, as sums of powers can agree for different long texts.
SUMMED_CHARS = 64


def listed(characters: str) -> np.ndarray:
    """A table for `Texts.is_in` that holds these ASCII characters."""
    out = np.zeros(129, bool)
    out[[ord(c) for c in characters]] = True
    return out


SPACES = listed(" \t\n\v\f\r")

_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of MULTIPLIER, kept for the next call."""
    global _powers
    if len(_powers) < n:
        _powers = np.full(max(n, SLICE_CHARS + 1), MULTIPLIER, np.uint64)
        _powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
    return _powers[:n]


INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
_inverses = np.ones(1, np.uint64)


def inverses(n: int) -> np.ndarray:
    global _inverses
    if len(_inverses) < n:
        _inverses = np.full(max(n, SLICE_CHARS + 1), INVERSE, np.uint64)
        _inverses[0] = 1
        np.multiply.accumulate(_inverses, out=_inverses)
    return _inverses[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


class Texts:
    """Some whole texts, joined: `codes` holds their code points, and text i spans bounds[i] to bounds[i + 1]."""

    def __init__(self, texts: list[str]):
        self.joined = "".join(texts)
        self.codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), "<u4")
        self.bounds = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=self.bounds[1:])
        self.ascii = np.minimum(self.codes, 128).astype(np.uint8)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def is_in(self, table: np.ndarray) -> np.ndarray:
        """For each character, its entry in a table of the ASCII characters; the last entry is for all others."""
        return table[self.ascii]

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case; `joined` stays as it is."""
        out = copy(self)
        capital = (self.ascii >= 65) & (self.ascii <= 90)
        out.codes, out.ascii, out._sums = self.codes + capital * np.uint32(32), self.ascii + capital * np.uint8(32), None
        return out

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        return self.count(np.flatnonzero(mask))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of True; runs never cross texts."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words: runs without ASCII white space."""
        return self.runs(~self.is_in(SPACES))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines that hold a character."""
        return self.runs(self.codes != NEWLINE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's characters; equal spans hash alike, wherever they stand."""
        if self._sums is None:
            n = len(self.codes)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum((self.codes + np.uint64(1)) * powers(n), out=self._sums[1:])
        h = (self._sums[ends] - self._sums[starts]) * inverses(len(self.codes) + 1)[starts]
        h = mixed(h + (ends - starts).astype(np.uint64) * MIX)
        long = np.flatnonzero(ends - starts > SUMMED_CHARS)
        h[long] = [xxhash.xxh3_64_intdigest(self.codes[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
        return h

    def rows(self, starts: np.ndarray) -> np.ndarray:
        """The text that each ascending start lies in."""
        return np.repeat(np.arange(len(self)), self.count(starts))


#: Returns NumPy's freed arrays to the system; only the GNU C library has it.
_trim = getattr(ctypes.pythonapi, "malloc_trim", None)


def release_memory() -> None:
    """Return what Arrow and NumPy have freed to the system; a Python worker would keep it for its next tasks."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def slices(column: pa.Array, limit: int = SLICE_CHARS) -> Iterator[Texts]:
    """The texts of a column in order, in slices of about `limit` characters; null counts as empty."""
    held, size = [], 0
    for value in column:  # one by one, as a list would hold all texts of the batch once more
        text = value.as_py() or ""
        if held and size + len(text) > limit:
            yield Texts(held)
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield Texts(held)


def repeated(values: np.ndarray) -> np.ndarray:
    """For each value, whether it occurs twice or more."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return is_among(values, twice)


def is_among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For each value, whether an ascending array holds it."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


class Numbering:
    """Numbers distinct hashes from 0 on, in the order in which they are first met."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of ascending distinct hashes, and which of them are new."""
        at = np.searchsorted(self.hashes, hashes)
        new = ~is_among(hashes, self.hashes)
        fresh = np.arange(len(self), len(self) + new.sum())
        self.hashes, self.numbers = np.insert(self.hashes, at[new], hashes[new]), np.insert(self.numbers, at[new], fresh)
        return self.numbers[np.searchsorted(self.hashes, hashes)], new
