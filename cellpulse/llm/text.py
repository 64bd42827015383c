"""Vectorised access to the bytes and words of whole Arrow columns of text.

The kernels work on the contiguous byte buffer behind an Arrow string column,
so that no Python loop runs over documents, words or characters. Hashes are
64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21  # text handled at once; a longer single text makes a chunk of its own
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE_SPACE = b" \t\n\x0b\x0c\r"


_KEPT_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown on demand and kept up to a few chunks."""
    have = _KEPT_POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 4 * CHUNK_BYTES:
            _KEPT_POWERS[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def byte_class(inside) -> np.ndarray:
    """A lookup table over byte values that is true for the bytes in ``inside``."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    return table


NOT_SPACE = ~byte_class(WHITE_SPACE)
ALPHANUMERIC = byte_class([*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                           *range(128, 256)])


def column_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and the last one ends. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES):
    """Cut a record batch between rows so that each part holds about ``size`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.r_[0, np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, total[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def prefix_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash; :func:`span_hash` gives the hash of any span from it."""
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    running = np.zeros(len(data) + 1, np.uint64)
    np.multiply(values[data], _powers(_BASE, len(data)), out=running[1:])
    return np.cumsum(running, out=running)


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end; equal bytes give equal hashes."""
    return mix((running[ends] - running[starts]) * _powers(_INVERSE, len(running))[starts])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE):
    """Hash and text number of every word, ASCII letters lower-cased, in reading order."""
    member = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    edge = member.copy()
    edge[1:] &= ~member[:-1] | first[1:-1]
    starts = np.flatnonzero(edge)
    edge = member
    edge[:-1] &= ~member[1:] | first[1:-1]
    ends = np.flatnonzero(edge) + 1
    return span_hash(prefix_hash(data, lower=True), starts, ends), np.searchsorted(offsets, starts, "right") - 1


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int):
    """Hash and text number of each run of ``size`` words; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes, owner
    step, counts = np.uint64(_BASE), np.bincount(owner)
    found, of = [], []
    for n in range(1, size + 1):
        last = len(hashes) - n + 1
        if last < 1:
            break
        here = owner[:last] == owner[n - 1:]
        if n < size:
            here &= counts[owner[:last]] == n
        at = np.flatnonzero(here)
        run = np.full(len(at), n, np.uint64)
        for k in range(n):
            run = run * step + hashes[at + k]
        found.append(mix(run))
        of.append(owner[at])
    hashes, owner = np.concatenate(found), np.concatenate(of)
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]
