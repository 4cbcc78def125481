"""Messages that carry arrays between n-gram shards, serialized as compressed DataFrame rows.

A corpus has about as many distinct n-grams as tokens. Shuffling one row per n-gram would move
several times the size of the text; in sorted, compressed arrays each takes only a few bytes.
"""

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from panelwise.llm.arrays import run_offsets

MESSAGE_SCHEMA = (
    "length long, shard long, kind string, sender long, n_keys long, payload binary"
)
# Rows can be megabytes in size and are already compressed.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}
EMPTY_KEYS = np.zeros(0, np.uint64)

_ARROW_SCHEMA = pa.schema(
    dict(length="int64", shard="int64", kind="string", sender="int64")
    | dict(n_keys="int64", payload="binary")
)
_ARRAY_HEADER = "<3sI"


@dataclass
class ShardMessage:
    """Sorted hash `keys` and optional non-negative `values` for n-grams of one length."""

    length: int
    shard: int
    kind: str
    sender: int
    keys: np.ndarray
    values: Sequence[np.ndarray] = ()


def address(
    length: int,
    kind: str,
    sender: int,
    keys: np.ndarray,
    values: Sequence[np.ndarray],
    n_shards: int,
) -> Iterator[ShardMessage]:
    """Range-partition sorted keys and their values into one message per destination shard.

    Replies can therefore omit keys: once sorted by sender, they align with the original keys.
    """
    shards = (keys >> 32) * n_shards >> 32
    offsets = run_offsets(shards).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shard_values = [array[start:end] for array in values]
        yield ShardMessage(
            length, int(shards[start]), kind, sender, keys[start:end], shard_values
        )


def find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in sorted `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, lookup_keys)
    if len(keys):
        indices[keys.take(indices, mode="clip") != lookup_keys] = len(keys)
    return indices


def concat_values(messages: Iterable[ShardMessage]) -> list[np.ndarray]:
    """Concatenate corresponding value arrays across messages."""
    return [np.concatenate(arrays) for arrays in zip(*(msg.values for msg in messages))]


def to_table(messages: Iterable[ShardMessage]) -> pa.Table:
    """Serialize messages to an Arrow table with one `MESSAGE_SCHEMA` row per message."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for msg in messages:
        deltas = np.diff(msg.keys, prepend=np.uint64(0))
        arrays = [
            _to_bytes(deltas.view(np.int64)),
            *(_to_bytes(_downcast(v)) for v in msg.values),
        ]
        payload = compressor.compress(b"".join(arrays))
        row = msg.length, msg.shard, msg.kind, msg.sender, len(msg.keys), payload
        rows.append(dict(zip(_ARROW_SCHEMA.names, row)))
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def group_by_kind(table: pa.Table) -> dict[str, list[ShardMessage]]:
    """Deserialize messages and group them by kind, sorted by sender regardless of row order."""
    decompressor = zstandard.ZstdDecompressor()
    messages = defaultdict(list)
    for row in sorted(table.to_pylist(), key=lambda row: row["sender"]):
        deltas, *values = _from_bytes(decompressor.decompress(row["payload"]))
        header = row["length"], row["shard"], row["kind"], row["sender"]
        messages[row["kind"]].append(
            ShardMessage(*header, np.cumsum(deltas.view(np.uint64)), values)
        )
    return messages


def _downcast(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind == "f":
        return values.astype(np.float32)
    if values.dtype == np.uint64:
        return values
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _count_byte_planes(dtype: np.dtype) -> int:
    """Return the number of byte planes to split an array into before compression.

    Numbers compress best byte-shuffled, but hashes only compress when a whole value repeats.
    """
    return 1 if dtype == np.uint64 else dtype.itemsize


def _to_bytes(values: np.ndarray) -> bytes:
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, _count_byte_planes(values.dtype))
        .T
    )
    header = struct.pack(_ARRAY_HEADER, values.dtype.str.encode(), values.nbytes)
    return header + np.ascontiguousarray(planes).tobytes()


def _from_bytes(data: bytes) -> Iterator[np.ndarray]:
    offset = 0
    while offset < len(data):
        dtype_code, size = struct.unpack_from(_ARRAY_HEADER, data, offset)
        dtype = np.dtype(dtype_code.decode())
        offset = offset + struct.calcsize(_ARRAY_HEADER)
        planes = np.frombuffer(data, np.uint8, size, offset).reshape(
            _count_byte_planes(dtype), -1
        )
        yield np.stack(planes, axis=1).ravel().view(dtype)
        offset += size
