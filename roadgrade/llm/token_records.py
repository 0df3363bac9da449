"""Store token ids as length-delimited binary records, with an offset index for random access.

Record layout (little-endian):

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload int64 doc_id, uint8 1 if there is a doc_id, uint8 bytes per id (2 or 4), then the unsigned ids
    uint32  masked CRC-32 of the payload

A checksum is masked by rotating it right by 15 bits and adding a constant, so that it stays reliable for data that
itself contains checksums. A committed output version has the record files in `shards/` and the Parquet table
`index/`. Partial output from failed tasks stays isolated in the staging directory `drafts/`.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrade.llm import fragments
from roadgrade.llm.batches import BATCH_BYTES, split_by_bytes, sizes_to_offsets
from roadgrade.llm.text import text_or_empty
from roadgrade.llm.tokens import Encoder, get_shared_encoder
from roadgrade.operators.joins import lookup_join_bounded
from roadgrade.sources import files
from roadgrade.sources.scratch import materialize_to_parquet
from roadgrade.sources.store import VersionedPath

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
HEADER = "<q?B"
CRC_MASK_DELTA = 0xA282EAD8


@dataclass(frozen=True)
class TokenRecords:
    """A committed set of token record files."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenRecords:
        """Open the latest version of the records at `path`."""
        return cls(spark, VersionedPath(spark, path).current()[-1].folder)

    def index(self) -> DataFrame:
        """Read the index: `doc_id`, `shard`, byte `offset`, `n_bytes`, `n_tokens` and `start` (global token offset)."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, shuffle_seed: int | None = None, packed: bool = False) -> DataFrame:
        """Read all records as `doc_id`, `start` and `token_ids`, in file order or shuffled by `shuffle_seed`.

        Only the index is sorted; each task then seeks to its records. With `packed` the ids are one binary value of
        little-endian 32-bit integers instead of an array. A checksum mismatch fails the job.
        """
        sort_keys = ["shard", "offset"]
        if shuffle_seed is not None:
            sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), "doc_id", "start"))
        index = self.index().select("doc_id", "shard", "offset", "n_bytes", "start")
        n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
        entries = (
            index.repartitionByRange(n_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("doc_id")
        )
        schema = (
            f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
        )
        return entries.mapInArrow(partial(_read_entries, self.folder, packed), schema)


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
) -> TokenRecords:
    """Tokenize every row, append `end_id`, and write one record per row in ascending `doc_id` order.

    A null or empty text encodes to just `end_id`. Null ids sort first, and rows with the same id are all kept, ordered
    by a hash of their text. Without `n_shards` Spark sizes the shards like any shuffle partitions. A shard is renamed
    into place only when complete and a retried task writes identical bytes, so the write tolerates executor loss. The
    previous version at `path` stays current until the new one is committed.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    sort_keys = ["doc_id", "digest"]
    partitioned = texts.withColumn("digest", F.xxhash64("text")).repartitionByRange(
        *filter(None, [n_shards]), *sort_keys
    )
    with VersionedPath(spark, path).new_version() as folder:
        fs, shards_dir = files.resolve_path(spark, f"{folder}/shards")
        fs.mkdirs(shards_dir)
        fs.mkdirs(files.resolve_path(spark, f"{folder}/drafts")[1])
        folder_uri = fs.makeQualified(shards_dir).getParent().toString()
        write_partition = partial(
            _write_shard, folder_uri, get_shared_encoder(spark, tokenizer_path), end_id
        )
        schema = "doc_id long, shard int, offset long, n_bytes long, n_tokens long, start long"
        entries = materialize_to_parquet(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, schema
            )
        )
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        shard_offsets = shard_totals.select(
            "shard",
            (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias(
                "before"
            ),
        )
        index = lookup_join_bounded(entries, shard_offsets, ["shard"]).withColumn(
            "start", F.col("start") + F.col("before")
        )
        index.drop("before").write.parquet(f"{folder}/index")
    return TokenRecords(spark, folder_uri)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a record. `ids` must be little-endian unsigned integers."""
    payload = (
        struct.pack(HEADER, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Return the document id and token ids of a record. Raises ValueError if it is truncated or corrupt."""
    prefix_size = LENGTH_BYTES + CHECKSUM_BYTES
    payload = record[prefix_size:-CHECKSUM_BYTES]
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    if record[:prefix_size] != length + _masked_crc(length) or record[
        -CHECKSUM_BYTES:
    ] != _masked_crc(payload):
        raise ValueError("a token record is cut short or fails its checksum")
    doc_id, has_id, bytes_per_id = struct.unpack_from(HEADER, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(HEADER)
    )


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + CRC_MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def _resolve_shard_path(folder: str, shard: int) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(
            f"{folder.replace('s3a://', 's3://')}/shards/{shard:06d}.records",
            safe=":/@",
        )
    )


def _write_shard(
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in split_by_bytes(batch["text"], fragments.LOOKUP_BATCH_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    token_offset = 0
    end_token = np.array(
        [end_id], "<u2" if max(encoder().n_ids, end_id + 1) <= 2**16 else "<u4"
    )
    fs, path = _resolve_shard_path(folder, shard)
    staging_path = (
        f"{path.rpartition('/shards/')[0]}/drafts/{shard:06d}-{uuid.uuid4().hex}"
    )
    with fs.open_output_stream(staging_path) as stream:
        for chunk in chain([first_chunk], chunks):
            sequences = [
                np.concatenate([ids.astype(end_token.dtype), end_token])
                for ids in encoder().encode(chunk["text"])
            ]
            records = list(map(frame, chunk["doc_id"].to_pylist(), sequences))
            n_bytes, n_tokens = (
                np.fromiter(map(len, items), np.int64) for items in (records, sequences)
            )
            entries = {
                "doc_id": chunk["doc_id"],
                "shard": np.full(len(chunk), shard, np.int32),
                "offset": stream.tell() + sizes_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
                "start": token_offset + sizes_to_offsets(n_tokens)[:-1],
            }
            stream.write(b"".join(records))
            token_offset += n_tokens.sum()
            yield pa.record_batch(entries)
    fs.move(staging_path, path)


def _read_entries(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids_type = pa.binary() if packed else pa.list_(pa.int32())
    schema = pa.schema(
        {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": ids_type}
    )
    entries = (entry for batch in batches for entry in batch.to_pylist())
    row_buffer, buffered_bytes = [], 0
    for shard, shard_entries in groupby(entries, itemgetter("shard")):
        fs, path = _resolve_shard_path(folder, shard)
        with fs.open_input_file(path) as file:
            for entry in shard_entries:
                doc_id, ids = decode_record(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
                token_ids = (
                    ids.astype("<u4").tobytes() if packed else ids.astype(np.int32)
                )
                row_buffer.append(
                    {"doc_id": doc_id, "start": entry["start"], "token_ids": token_ids}
                )
                buffered_bytes += entry["n_bytes"]
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(row_buffer, schema)
                    row_buffer, buffered_bytes = [], 0
    if row_buffer:
        yield pa.RecordBatch.from_pylist(row_buffer, schema)
