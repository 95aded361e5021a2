"""Index files: a minimal perfect hash from keys to the locations of their token ids.

A key is identified by three 64-bit words of its SHA-256. The first selects a bucket, whose pilot
and the second word determine the slot (hash and displace; Belazzougui et al., 2009). The third is
stored in the slot as a fingerprint to detect missing keys. All numbers are little-endian::

    header    "MPHINDX1", keys u64, buckets u64
    pilots    u32 per bucket; with the top bit set, the other bits are the slot itself
    slots     fingerprint u64, offset u64, shard u32, length u32 per key
"""

import struct
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import mix64

DIGEST_BYTES = 24
_MAGIC = b"MPHINDX1"
_HEADER = "<8sQQ"
_SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("length", "<u4")]
)
_DIRECT_SLOT_FLAG = 1 << 31


class Location(NamedTuple):
    """A document's shard, and its offset and length within that shard, measured in tokens."""

    shard: int
    offset: int
    length: int


def build_index(entries: pa.Table) -> bytes:
    """Build an index file from rows of (digest, shard, offset, length) with distinct digests."""
    digests = np.frombuffer(b"".join(entries["digest"].to_pylist()), "<u8").reshape(
        -1, 3
    )
    pilots, slots = _find_pilots(digests[:, 0], digests[:, 1])
    table = np.zeros(len(digests), _SLOT)
    table["fingerprint"][slots] = digests[:, 2]
    for field in Location._fields:
        table[field][slots] = entries[field].to_numpy()
    header = struct.pack(_HEADER, _MAGIC, len(table), len(pilots))
    return header + pilots.tobytes() + table.tobytes()


class IndexFile:
    """Looks up a key in an open index file with two small reads, regardless of file size."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._pilots_at = struct.calcsize(_HEADER)
        header = source.read_at(self._pilots_at, 0)
        magic, self._keys, self._buckets = struct.unpack(_HEADER, header)
        if magic != _MAGIC:
            raise ValueError("not an index file of a token store")

    def locate(self, digest: bytes) -> Location | None:
        bucket_hash, slot_hash, fingerprint = struct.unpack("<3Q", digest)
        pilot_offset = self._pilots_at + 4 * (bucket_hash % self._buckets)
        pilot = int.from_bytes(self._source.read_at(4, pilot_offset), "little")
        if pilot & _DIRECT_SLOT_FLAG:
            slot = pilot - _DIRECT_SLOT_FLAG
        else:
            slot = _slots(np.array([slot_hash], np.uint64), pilot, self._keys).item()
        slot_offset = self._pilots_at + 4 * self._buckets + _SLOT.itemsize * slot
        record = np.frombuffer(self._source.read_at(_SLOT.itemsize, slot_offset), _SLOT)
        stored_fingerprint, offset, shard, length = record.item()
        return (
            Location(shard, offset, length)
            if stored_fingerprint == fingerprint
            else None
        )


def _slots(hashes: np.ndarray, pilot: int, size: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(pilot)) % np.uint64(size)).view(np.int64)


def _find_pilots(
    bucket_hashes: np.ndarray, slot_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pilots that map n keys to n distinct slots, along with each key's slot.

    Buckets are placed largest first. All buckets of one size try the same pilot at once, and keep
    it if all their slots are free and have no collisions. Singleton buckets fill the remaining slots.
    """
    size = len(slot_hashes)
    pilots = np.zeros(size // 2 + 1, "<u4")
    buckets = (bucket_hashes % np.uint64(len(pilots))).view(np.int64)
    by_bucket = np.lexsort((slot_hashes, buckets))
    if (
        (np.diff(buckets[by_bucket]) == 0) & (np.diff(slot_hashes[by_bucket]) == 0)
    ).any():
        raise ValueError("an index cannot hold the same key twice")
    bucket_sizes = np.bincount(buckets)[buckets[by_bucket]]
    slots = np.zeros(size, np.int64)
    slot_owners = np.zeros(size, np.int64)
    is_free = np.ones(size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = by_bucket[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        for pilot in count():
            if not len(pending):
                break
            candidate_slots = _slots(slot_hashes[pending], pilot, size)
            slot_owners[candidate_slots] = pending
            placed = (
                is_free[candidate_slots] & (slot_owners[candidate_slots] == pending)
            ).all(axis=1)
            slots[pending[placed]] = candidate_slots[placed]
            is_free[candidate_slots[placed]] = False
            pilots[buckets[pending[placed, 0]]] = pilot
            pending = pending[~placed]
    singletons = by_bucket[bucket_sizes == 1]
    slots[singletons] = np.flatnonzero(is_free)
    pilots[buckets[singletons]] = slots[singletons] + _DIRECT_SLOT_FLAG
    return pilots, slots
