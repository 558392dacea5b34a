"""Intermediate results in the session's shared folder.

Tables are written by Spark. Arrays that tasks look up at random are ``.npy`` files that
workers map into memory, so that all workers of a machine share one copy and only touched
pages are read. Files stay in the shared folder; the cluster's owner clears it.
"""

from __future__ import annotations

import math
import mmap
import os
import tempfile
import uuid
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import shared_folder

#: Arrays start at multiples of this many bytes, so that numpy reads them in place.
_ALIGNED = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage."""
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _place(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return system, f"{path}/{name}.npy"


def save_arrays(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Store arrays as a whole or not at all; a repeated task writes the same file again."""
    system, path = _place(folder, name)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for array in arrays:
            np.save(out, array)
            out.write(bytes(-out.tell() % _ALIGNED))
    system.move(part, path)


def _mapped(file: BinaryIO) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory without keeping the file open."""
    size = file.seek(0, os.SEEK_END)
    whole = mmap.mmap(file.fileno(), size, access=mmap.ACCESS_READ, trackfd=False)
    found, at = [], 0
    while at < size:
        file.seek(at)
        version = np.lib.format.read_magic(file)
        read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        shape, by_column, kind = read(file)
        array = np.frombuffer(whole, kind, math.prod(shape), file.tell())
        found.append(array.reshape(shape, order="F" if by_column else "C"))
        at = file.tell() + array.nbytes
        at += -at % _ALIGNED
    return found


def open_arrays(folder: str, name: str) -> list[np.ndarray]:
    """Map stored arrays into memory. Any number of them can be open: none holds a file handle.

    Where the shared folder is not a mounted one, the file is first copied to an unnamed
    temporary file, which disappears with the process.
    """
    system, path = _place(folder, name)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return _mapped(file)
    with system.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return _mapped(copy)


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Store one array."""
    save_arrays(folder, name, array)


def open_array(folder: str, name: str) -> np.ndarray:
    """Map a single stored array into memory."""
    return open_arrays(folder, name)[0]


@dataclass
class IdSet:
    """A set of 64-bit ids of any size, as sorted arrays that workers map into memory."""

    folder: str
    shards: int
    filled: set[int]
    _open: dict[int, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def save(ids: DataFrame, per_shard: int = 4_000_000) -> IdSet:
        """Store the distinct ids in the only column of ``ids``."""
        ids = stored(ids.toDF("id"), "ids")
        shards = ids.count() // per_shard + 1
        folder = shared_folder(ids.sparkSession, "id-set")

        def save(group: pa.Table) -> pa.Table:
            values = np.sort(group["id"].to_numpy())
            save_array(folder, f"{values[0] % shards}", values)
            return pa.table({"shard": [int(values[0] % shards)]})

        rows = ids.groupBy(F.pmod("id", F.lit(shards))).applyInArrow(save, "shard long").collect()
        return IdSet(folder, shards, {row["shard"] for row in rows})

    def has(self, ids: np.ndarray) -> np.ndarray:
        found = np.zeros(len(ids), bool)
        home = ids % self.shards
        for shard in self.filled.intersection(np.unique(home).tolist()):
            if shard not in self._open:
                self._open[shard] = open_array(self.folder, str(shard))
            rows, known = np.flatnonzero(home == shard), self._open[shard]
            found[rows] = known[np.minimum(np.searchsorted(known, ids[rows]), len(known) - 1)] == ids[rows]
        return found
