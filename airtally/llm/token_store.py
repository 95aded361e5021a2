"""Store token ids as raw binary shards, with an index for constant-time document lookup.

A store is a versioned folder. A version becomes visible only after all of these are written::

    payload/*.bin    little-endian token ids of consecutive documents, with no separators
    index/*.idx      one minimal perfect hash per key partition; see ``perfect_hash``
    documents/       Parquet: each document's key, shard, offset and length
    manifest/        Parquet: one row per payload or index file

Each task attempt writes to a unique file name, and the manifest lists only files from attempts
that Spark committed. Failed or retried tasks therefore cannot corrupt the store, and no rename is
needed. Executors access the binary files through ``pyarrow.fs``.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally import files
from airtally.llm.arrays import iter_chunk_slices, prefix_sums, iter_run_slices
from airtally.llm.frames import freeing_shuffles, broadcast_model, iter_text_chunks
from airtally.llm.perfect_hash import DIGEST_BYTES, IndexFile, Location, build_index
from airtally.llm.tokenizing import Encoder
from airtally.session import get_shuffle_partitions
from airtally.task_files import TaskFileSystem
from airtally.versions import VersionedFolder, resolve_current_version

KEYS_PER_PARTITION = 250_000
"""Approximate maximum number of keys per index file. One task builds each file in memory."""

_ENCODE_CHUNK_BYTES = 8 * 1024**2
_READ_CHUNK_TOKENS = 2**21
_LOCATION_TYPE = (
    StructType().add("shard", "long").add("offset", "long").add("length", "long")
)
_CONTENT_TYPE = (
    StructType().add("start", "long").add("n_tokens", "long").add("token_ids", "binary")
)


class StoreFolder(NamedTuple):
    """File access to one version of a store, usable from a task or any other process."""

    storage: TaskFileSystem
    uri: str

    def open(self, name: str) -> pa.NativeFile:
        fs, folder = self.storage.locate(self.uri)
        return fs.open_input_file(f"{folder}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        fs, folder = self.storage.locate(self.uri)
        return fs.open_output_stream(f"{folder}/{name}", compression=None)


class TokenReader:
    """Reads a store by key from any process, without Spark. Keeps one entry per file in memory."""

    def __init__(self, root: StoreFolder, manifest: pa.Table) -> None:
        entries = manifest.sort_by("number").to_pylist()
        shards = [row for row in entries if row["kind"] == "payload"]
        starts = prefix_sums(
            np.array([row["size"] for row in shards], np.int64)
        ).tolist()
        self._root = root
        self._shards = {row["number"]: row["file"] for row in shards}
        self._starts = dict(zip(self._shards, starts))
        self._indexes = {
            row["number"]: row["file"] for row in entries if row["kind"] == "index"
        }
        self._id_bytes = entries[0]["id_bytes"] if entries else 4
        self.parts = entries[0]["parts"] if entries else 1

    def get(self, key: int | str | None) -> np.ndarray | None:
        """Return a document's token ids using four range reads, or None if the key is missing."""
        digest = hashlib.sha256(b"" if key is None else f"={key}".encode()).digest()
        partition_id = int.from_bytes(digest[-4:]) % self.parts
        if partition_id not in self._indexes:
            return None
        with self._root.open(self._indexes[partition_id]) as index:
            location = IndexFile(index).locate(digest[:DIGEST_BYTES])
        if not location:
            return None
        with self._root.open(self._shards[location.shard]) as shard:
            return self._ids(shard, location.offset, location.length)

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (key, part, digest) rows to (key, shard, offset, length), dropping missing keys.

        The input should be sorted by ``part``.
        """
        cached_id = index = None
        for batch in batches:
            for group in (
                batch[rows] for rows in iter_run_slices(batch["part"].to_numpy())
            ):
                if (part_id := group["part"][0].as_py()) not in self._indexes:
                    continue
                if part_id != cached_id:
                    with self._root.open(self._indexes[part_id]) as source:
                        cached_id, index = part_id, IndexFile(
                            pa.BufferReader(source.read_buffer())
                        )
                results = [
                    index.locate(digest) for digest in group["digest"].to_pylist()
                ]
                keys = group["key"].filter(
                    [location is not None for location in results]
                )
                locations = np.array(list(filter(None, results)), np.int64).reshape(
                    -1, 3
                )
                yield pa.record_batch([keys, *locations.T], ["key", *Location._fields])

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (key, shard, offset, length) rows to (key, start, n_tokens, token_ids).

        The input should be sorted by ``shard``.
        """
        for batch in batches:
            for group in (
                batch[rows] for rows in iter_run_slices(batch["shard"].to_numpy())
            ):
                shard_id = group["shard"][0].as_py()
                offsets = group["offset"].to_numpy()
                lengths = group["length"].to_numpy()
                with self._root.open(self._shards[shard_id]) as shard:
                    for rows in iter_chunk_slices(lengths, _READ_CHUNK_TOKENS):
                        spans = zip(offsets[rows].tolist(), lengths[rows].tolist())
                        yield pa.record_batch(
                            {
                                "key": group["key"][rows],
                                "start": self._starts[shard_id] + offsets[rows],
                                "n_tokens": lengths[rows],
                                "token_ids": [
                                    self._ids(shard, *span).tobytes() for span in spans
                                ],
                            }
                        )

    def _ids(self, shard: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        payload = shard.read_at(length * self._id_bytes, offset * self._id_bytes)
        return np.frombuffer(payload, f"<u{self._id_bytes}", length).astype("<u4")


class TokenStore:
    """DataFrame access to the current version of a store.

    Results have the columns ``key``, ``start`` (the document's global token offset), ``n_tokens``
    and ``token_ids`` (little-endian uint32 values, regardless of the id width in the shards).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = resolve_current_version(spark, path)
        manifest = spark.read.parquet(files.join(self._folder, "manifest")).toArrow()
        self.reader = TokenReader(_store_folder(spark, self._folder), manifest)

    def fetch(self, requests: DataFrame, key_col: str = "doc_id") -> DataFrame:
        """Look up each requested key and read its token ids. Missing keys produce no rows."""
        reader_bc = broadcast_model(self._spark, self.reader)
        keys = requests.select(requests[key_col].alias("key"))
        locations = (
            keys.withColumns(_index_key_columns(keys["key"], self.reader.parts))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                lambda batches: reader_bc.value.locate(batches),
                _schema_with_key(keys, _LOCATION_TYPE),
            )
        )
        return self._read(locations)

    def scan(self) -> DataFrame:
        """Return all stored documents, including those with duplicate keys."""
        return self._read(
            self._spark.read.parquet(files.join(self._folder, "documents"))
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        """Read token ids, partitioning by payload range since cost depends on tokens, not rows."""
        reader_bc = broadcast_model(self._spark, self.reader)
        offset_bucket = F.floor(F.col("offset") / _READ_CHUNK_TOKENS)
        return (
            locations.repartition(
                get_shuffle_partitions(self._spark), "shard", offset_bucket
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                lambda batches: reader_bc.value.read(batches),
                _schema_with_key(locations, _CONTENT_TYPE),
            )
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    key_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
    part_keys: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenize each text in full and write the ids in ascending integer or string key order.

    Writes at most ``shards`` payload files, by default one per shuffle partition. The index has
    ``shards`` partitions, or more if needed to keep each at about ``part_keys`` keys or fewer.

    Null texts are treated as empty and stored as just the end-of-text id. Null keys are valid and
    sort first. Rows with duplicate keys are all stored contiguously, and the index points to the
    first of them. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    versions = VersionedFolder(spark, path)
    version = versions.begin()
    folder = versions.path_of(version)
    for name in ("payload", "index"):
        files.make_dirs(spark, files.join(folder, name))
    root = _store_folder(spark, folder)
    documents_path = files.join(folder, "documents")

    input_df = docs.select(docs[key_col].alias("key"), docs[text_col].alias("text"))
    shards = shards or get_shuffle_partitions(spark)
    with freeing_shuffles(spark):
        _write_payload(input_df, root, encoder, shards).write.parquet(documents_path)
    documents = spark.read.parquet(documents_path)
    num_partitions = max(math.ceil(documents.count() / part_keys), shards)
    manifest = (
        documents.groupBy(
            F.lit("payload").alias("kind"), F.col("shard").alias("number"), "file"
        )
        .agg(F.sum("length").alias("size"))
        .unionByName(_write_index(documents, root, num_partitions))
        .withColumns(
            {
                "id_bytes": F.lit(encoder.id_type.itemsize),
                "parts": F.lit(num_partitions),
            }
        )
    )
    manifest.hint("rebalance").write.parquet(files.join(folder, "manifest"))
    versions.commit(version)
    return TokenStore(spark, path)


def _write_payload(
    df: DataFrame, root: StoreFolder, encoder: Encoder, shards: int
) -> DataFrame:
    encoder_bc = broadcast_model(df.sparkSession, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        file_name = f"payload/{shard_id:06d}-{uuid.uuid4().hex}.bin"
        with root.create(file_name) as sink:
            for batch in chain([first_batch], batches):
                lengths = []
                for texts in iter_text_chunks(batch["text"], _ENCODE_CHUNK_BYTES):
                    ids = encoder_bc.value.encode(texts)
                    sink.write(ids.values.tobytes())
                    lengths.append(ids.lengths)
                offsets = tokens_written + prefix_sums(np.concatenate(lengths))
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "shard": pa.repeat(shard_id, len(batch)),
                        "offset": offsets[:-1],
                        "length": np.diff(offsets),
                        "file": pa.repeat(file_name, len(batch)),
                    }
                )

    # The extra range partitioning columns let a hot key's rows span several shards.
    sorted_df = (
        df.withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(shards, "key", "text_hash", "origin")
        .sortWithinPartitions("key", "text_hash")
        .select("key", F.make_valid_utf8("text").alias("text"))
    )
    return sorted_df.mapInArrow(
        write_shard, _schema_with_key(df, _LOCATION_TYPE).add("file", "string")
    )


def _write_index(
    documents: DataFrame, root: StoreFolder, num_partitions: int
) -> DataFrame:
    def write_partition(entries: pa.Table) -> pa.Table:
        partition_id = entries["part"][0].as_py()
        name = f"index/{partition_id:06d}-{uuid.uuid4().hex}.idx"
        with root.create(name) as sink:
            sink.write(build_index(entries))
        manifest_row = {
            "kind": "index",
            "number": partition_id,
            "file": name,
            "size": len(entries),
        }
        return pa.Table.from_pylist([manifest_row])

    deduped_df = documents.groupBy("key").agg(
        F.min(F.struct(*Location._fields)).alias("location")
    )
    return (
        deduped_df.withColumns(_index_key_columns(F.col("key"), num_partitions))
        .select("part", "digest", "location.*")
        .repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            write_partition, "kind string, number long, file string, size long"
        )
    )


def _index_key_columns(key: Column, num_partitions: int) -> dict[str, Column]:
    """Return a key's index partition and digest columns. Must match ``TokenReader.get``."""
    sha = F.sha2(F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit("")), 256)
    return {
        "part": (
            F.conv(F.right(sha, F.lit(8)), 16, 10).cast("long") % num_partitions
        ).cast("int"),
        "digest": F.unhex(F.left(sha, F.lit(2 * DIGEST_BYTES))),
    }


def _schema_with_key(df: DataFrame, fields: StructType) -> StructType:
    return StructType([df.schema["key"], *fields])


def _store_folder(spark: SparkSession, folder: str) -> StoreFolder:
    return StoreFolder(TaskFileSystem.of(spark), files.qualify_uri(spark, folder))
