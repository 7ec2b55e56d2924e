"""Arrays of numbers sent between tasks in a few large rows instead of one row per number."""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "part int, kind string, data binary"
_FIELDS = ["part", "kind", "data"]
#: Bytes of text behind one part of an exchange, so that a part's numbers fit in a task's memory.
PART_BYTES = 12 << 20


def parts_for(texts: DataFrame, text_col: str = "text") -> int:
    """The number of parts that suits what is gathered from all ``texts``."""
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, -(-size // PART_BYTES))


def to_bytes(columns: list[np.ndarray]) -> bytes:
    """Packs equally long arrays. Bytes of one significance stand together, so that the high bytes
    of sorted or small numbers are compressed away by the shuffle."""
    head = np.array([len(columns), len(columns[0])], np.int64).tobytes() + "".join(c.dtype.str.ljust(8) for c in columns).encode()
    return head + b"".join(np.ascontiguousarray(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T).tobytes() for c in columns)


def from_bytes(data: bytes) -> list[np.ndarray]:
    count, rows = np.frombuffer(data, np.int64, 2).tolist()
    at, out = 16 + 8 * count, []
    for k in range(count):
        kind = np.dtype(data[16 + 8 * k:24 + 8 * k].decode().strip())
        planes = np.frombuffer(data, np.uint8, rows * kind.itemsize, at).reshape(kind.itemsize, rows)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += rows * kind.itemsize
    return out


def send(part: np.ndarray, columns: list[np.ndarray], kind: str = "") -> Iterator[pa.RecordBatch]:
    """One row per part; ``part`` must be in order."""
    if len(part):
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield pa.RecordBatch.from_arrays([pa.array([int(part[a])], pa.int32()), pa.array([kind]), pa.array([to_bytes([c[a:b] for c in columns])], pa.binary())], _FIELDS)


def gather(sent: DataFrame, parts: int, merge: Callable[[int, dict[str, list[np.ndarray]]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Brings the rows of each part to one task and calls ``merge(part, columns by kind)`` there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, dict[str, list[list[np.ndarray]]]] = {}
        for batch in batches:
            for part, kind, data in zip(*(batch.column(c) for c in _FIELDS)):
                found.setdefault(part.as_py(), {}).setdefault(kind.as_py(), []).append(from_bytes(data.as_py()))
        for part in sorted(found):
            kinds = found.pop(part)
            yield from merge(part, {k: [np.concatenate(c) for c in zip(*kinds.pop(k))] for k in list(kinds)})

    return sent.repartitionById(parts, F.col("part")).mapInArrow(run, schema)


def sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return (keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values))


# ---------------------------------------------------------------------------- arrays in shared files

def _local(path: str) -> str | None:
    where = urlparse(path)
    return where.path if where.scheme in ("", "file") else None


def save(path: str, array: np.ndarray) -> None:
    """Writes an array as a whole: a task that is repeated replaces it by the same content."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    if (local := _local(path)) is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(draft := f"{local}.{uuid.uuid4().hex}", "wb") as f:
            f.write(buffer.getbuffer())
        os.replace(draft, local)
    else:
        from pyarrow import fs

        store, name = fs.FileSystem.from_uri(path)
        with store.open_output_stream(name) as f:
            f.write(buffer.getbuffer())


def load(path: str) -> np.ndarray:
    """A saved array: memory-mapped where the shared folder is mounted, else read."""
    if (local := _local(path)) is not None:
        return np.load(local, mmap_mode="r")
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as f:
        return np.load(io.BytesIO(f.read()))
