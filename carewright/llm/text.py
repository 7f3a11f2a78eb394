"""Text as NumPy arrays, for operators that read every byte of a corpus.

An Arrow string column already is one block of UTF-8 bytes with offsets, so words can be
found and hashed for many documents in a few array operations.  Words are the maximal runs
without blanks or the control characters 0x09 to 0x0D, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 15  # bytes worked on at a time, so that temporary arrays stay small

_BASE = 0x9E3779B97F4A7C15


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def _lower(data: np.ndarray) -> np.ndarray:
    return data + ((data - np.uint8(65) < 26).view(np.uint8) << 5)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64, as many as were ever needed."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, BLOCK + 1), self.base, np.uint64)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def blocks(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """Cut a column into blocks of whole documents of about ``BLOCK`` bytes.

    Yields the first document's row, offsets within the block, its bytes, and whether its last
    document ends there.  A document that is longer than a block comes in several, cut behind
    blanks only, so no word is split; all but the last of them say False.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK, side="right")) - 1)
        lo, hi = int(offsets[i]), int(offsets[j])
        while hi - lo > BLOCK:
            blanks = np.flatnonzero(_blank(data[lo : lo + BLOCK]))
            if len(blanks):
                end = lo + int(blanks[-1]) + 1
            else:
                blanks = np.flatnonzero(_blank(data[lo + BLOCK : hi]))
                end = lo + BLOCK + int(blanks[0]) + 1 if len(blanks) else hi
            if end == hi:
                break
            yield i, np.array([0, end - lo]), data[lo:end], False
            lo = end
        yield i, np.append(0, offsets[i + 1 : j + 1] - lo), data[lo:hi], True
        i = j


def word_hashes(offsets: np.ndarray, data: np.ndarray, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a block's words in order, and the number of words of each document.

    With ``stems``, the hashes have a row for whole words and one for each length in bytes to
    which longer words are cut.
    """
    blank = np.ones(len(data) + 1, bool)
    blank[:-1] = _blank(data)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.append(True, blank[:-1])
    before[inner] = True
    start = np.flatnonzero(~blank & before)
    after = blank[1:].copy()
    after[inner - 1] = True
    end = np.flatnonzero(~blank[:-1] & after) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_lower(data).astype(np.uint64) + np.uint64(1)) * _UP.upto(len(data))[: len(data)], out=total[1:])
    down = _DOWN.upto(len(data) + 1)[start]
    hashes = mix((total[end] - total[start]) * down)
    if stems:
        hashes = np.stack([hashes, *(mix((total[np.minimum(end, start + n)] - total[start]) * down + np.uint64(n)) for n in stems)])
    return hashes, np.diff(np.searchsorted(start, offsets))


def only_letters(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and a blank for every other ASCII character but a-z."""
    data = _lower(data)
    return np.where((data >= 128) | (data - np.uint8(97) < 26), data, np.uint8(32))


def document_words(column: pa.Array, letters: bool = False, stems: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of whole documents: first row, each document's word offsets, and the hashes.

    The parts of a long document are put together again, so its words come in one piece.
    With ``letters``, words are runs of letters, without digits and punctuation.
    ``stems``: see ``word_hashes``.
    """
    parts: list[np.ndarray] = []
    for row, at, data, ends in blocks(*utf8(column)):
        hashes, n = word_hashes(at, only_letters(data) if letters else data, stems)
        if parts or not ends:
            parts.append(hashes)
            if not ends:
                continue
            hashes = np.concatenate(parts, axis=-1)
            n, parts = np.array([hashes.shape[-1]]), []
        yield row, np.append(0, np.cumsum(n)), hashes


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each document, 0 for one without any."""
    total = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return total[offsets[1:]] - total[offsets[:-1]]
