"""Sorted hash arrays: compact tables that workers map into memory.

A table is a sorted array of 64-bit hashes and arrays of values in the same
order.  Large tables are cut into shards by the hash's leading bits; tasks
write the shards as plain binary files into the shared folder, and workers
map the files instead of loading them, so the table may outgrow memory.

``HashArrays`` keeps whole hashes and finds a row's place.  ``CountArrays``
serves counts that are mostly small, in about five bytes a row: a byte per count
and the part of the hash that tells it from its neighbours.  It takes an absent
hash for a present one about once in 300 million times.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyarrow import fs

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)
# Shards of one table that a worker keeps mapped; systems limit the maps of a process.
MAX_OPEN = 2_000
# Counts from here on don't fit the byte that others have.
LARGE = 255


def hash_of(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of integer columns; the order of columns matters."""
    out = np.zeros(1, np.uint64)
    for column in columns:
        out = (out + column.astype(np.uint64) + np.uint64(1)) * FACTOR
        out ^= out >> SHIFT
    return out


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash stands in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def shard_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each hash; shards are equal ranges of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(np.int64)


def by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, and where."""
    # Few bytes a number make the stable sort a fast one.
    rank = np.argsort(shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable")
    cuts = np.flatnonzero(np.diff(shards[rank], prepend=-1, append=-1))
    for start, stop in zip(cuts[:-1], cuts[1:]):
        yield int(shards[rank[start]]), rank[start:stop]


def write_shard(folder: str, table: str, shard: int, *columns: np.ndarray) -> None:
    """Write one shard's hashes and values one after the other; a repeated task replaces the file by an equal one."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/{table}")
    path = f"{root}/{table}/{shard}"
    partial = f"{path}.{np.random.default_rng().integers(1 << 62)}"
    with store.open_output_stream(partial) as out:
        for values in columns:
            out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
    store.move(partial, path)


@lru_cache(maxsize=4)
def local_folder(folder: str) -> str:
    """A path at which this worker can map the files of ``folder``.

    A mounted folder is used in place; files of a remote store are copied to
    the worker's temporary folder once.
    """
    store, root = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return root
    copy = tempfile.mkdtemp(prefix="hash-arrays-")
    fs.copy_files(root, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
    return copy


def mapped(path: str) -> np.ndarray:
    """The bytes of a file; none where it is missing or empty, as for a shard into which no row fell."""
    return np.asarray(np.memmap(path, np.uint8, "r")) if os.path.exists(path) and os.path.getsize(path) else np.empty(0, np.uint8)


class HashArrays:
    """A table written by ``write_shard``; shards are mapped into memory when they are first needed."""

    def __init__(self, folder: str, table: str, n_shards: int, *types: type):
        paths = [f"{local_folder(folder)}/{table}/{shard}" for shard in range(n_shards)]
        sizes = [np.dtype(kind).itemsize for kind in (np.uint64, *types)]

        def columns(shard: int) -> list[np.ndarray]:
            data = mapped(paths[shard])
            parts = np.split(data, np.cumsum(sizes[:-1]) * (len(data) // sum(sizes)))
            return [part.view(kind) for part, kind in zip(parts, (np.uint64, *types))]

        self.columns, self.types = lru_cache(MAX_OPEN)(columns), types
        self.offsets = np.cumsum([0, *(os.path.getsize(p) // sum(sizes) if os.path.exists(p) else 0 for p in paths)])

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def look_up(self, wanted: np.ndarray) -> list[np.ndarray]:
        """The place of each wanted hash in the whole table, and its values.

        Absent hashes have place -1 and values 0.  The hashes are searched in
        sorted order, so each mapped page is visited once.
        """
        rank = np.argsort(wanted)
        wanted = wanted[rank]
        n_shards = len(self.offsets) - 1
        cuts = np.searchsorted(shard_of(wanted, n_shards), np.arange(n_shards + 1))
        place = np.full(len(wanted), -1, np.int64)
        values = [np.zeros(len(wanted), kind) for kind in self.types]
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            keys, *columns = self.columns(shard)
            at, known = find(keys, wanted[part])
            to, at = rank[part][known], at[known]
            place[to] = at + self.offsets[shard]
            for out, column in zip(values, columns):
                out[to] = column[at]
        return [place, *values]


def write_counts(folder: str, table: str, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
    """Write one shard of a ``CountArrays`` table: sorted hashes, and a row of ``counts`` per column.

    The leading bits of a hash choose one of the buckets, which hold about twelve
    hashes each; the next 32 bits are kept.  Counts from 255 on stand in a list
    of their own.
    """
    bits = max(1, (len(hashes) // 16).bit_length())
    starts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    large = np.flatnonzero(counts.ravel() >= LARGE)
    write_shard(folder, table, shard, np.array([len(hashes), bits, len(large)]), large, counts.ravel()[large],
                starts.astype(np.uint32), (hashes >> np.uint64(32 - bits)).astype(np.uint32),
                np.minimum(counts, LARGE).astype(np.uint8))


class CountShard:
    """One file of ``write_counts``."""

    def __init__(self, path: str, n_columns: int):
        data = mapped(path)
        self.n, self.bits, n_large = map(int, data[:24].view(np.int64)) if len(data) else (0, 1, 0)
        sizes = (24, 8 * n_large, 8 * n_large, 4 * ((1 << self.bits) + 1), 4 * self.n)
        _, large, values, starts, rests, counts = np.split(data, np.cumsum(sizes))
        self.large, self.values = large.view(np.int64), values.view(np.int64)
        self.starts, self.rests, self.counts = starts.view(np.uint32), rests.view(np.uint32), counts.reshape(n_columns, -1)

    def look_up(self, wanted: np.ndarray) -> np.ndarray:
        """A row of counts per column; 0 for absent hashes."""
        out = np.zeros((len(self.counts), len(wanted)), np.int64)
        if not self.n:
            return out
        bucket = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        rest = (wanted >> np.uint64(32 - self.bits)).astype(np.uint32)
        first, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        # Search all buckets at once: pass over ever shorter stretches of smaller hashes.
        at = first
        for i in reversed(range(int((end - first).max()).bit_length())):
            last = at + ((1 << i) - 1)
            at = at + (((last < end) & (self.rests.take(last, mode="clip") < rest)).astype(np.int64) << i)
        known = np.flatnonzero((at < end) & (self.rests.take(at, mode="clip") == rest))
        at = at[known]
        for i, column in enumerate(self.counts):
            count = column[at].astype(np.int64)
            large = np.flatnonzero(count == LARGE)
            count[large] = self.values[np.searchsorted(self.large, at[large] + i * self.n)]
            out[i, known] = count
        return out


class CountArrays:
    """A table written by ``write_counts``, with a shard named for each wanted hash."""

    def __init__(self, folder: str, table: str, n_columns: int):
        root = f"{local_folder(folder)}/{table}"
        self.shard, self.n_columns = lru_cache(MAX_OPEN)(lambda shard: CountShard(f"{root}/{shard}", n_columns)), n_columns

    def look_up(self, wanted: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """A row of counts per column; 0 for absent hashes."""
        out = np.empty((self.n_columns, len(wanted)), np.int64)
        for shard, places in by_shard(shards):
            out[:, places] = self.shard(shard).look_up(wanted[places])
        return out
