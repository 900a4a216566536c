"""Store token ids as length-delimited records, with an offset index for random access.

A dataset folder contains ``shards/*.tfrecord`` and the Parquet table ``index``. Each payload holds
the document key (8 bytes), a non-null flag (1 byte), the id width in bytes (1 byte) and the ids.

Each task attempt writes a uniquely named shard, and Spark commits the index rows of only one
attempt. Readers go through the index, so they never see orphaned shards from a lost executor.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.columns import sanitize_text
from starmart.llm.framing import encode_record, decode_record
from starmart.llm.tokens import ID_TYPE, encoder_for, read_tokenizer_definition
from starmart.llm.workers import (
    chunk_slices,
    resolve_file_system,
    chunk_by_size,
    distribute_package,
)
from starmart.storage.folder import Folder

_READ_BYTES = 4 * 1024**2
_PAYLOAD_HEADER = struct.Struct("<q?B")
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def serialize(key: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document's key and token ids into a record."""
    return encode_record(
        _PAYLOAD_HEADER.pack(key or 0, key is not None, ids.itemsize) + ids.tobytes()
    )


def deserialize(record: bytes) -> tuple[int | None, np.ndarray]:
    """Deserialize a record into its document key and token ids."""
    payload = decode_record(record)
    key, has_key, bytes_per_id = _PAYLOAD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEADER.size)
    return key if has_key else None, ids


def write_records(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each row, append ``end_id`` and write the records in ascending ``key`` order.

    Ids are stored in 16 bits if the vocabulary fits. Null keys sort first, and rows with duplicate
    keys are all written, ordered by text hash. Fails if the folder already contains an index.
    """
    folder = Folder(docs.sparkSession, path)
    (folder / "shards").create()
    distribute_package(docs.sparkSession)
    shards_uri = (folder / "shards").uri
    definition = read_tokenizer_definition(tokenizer_path)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (fs, directory) = encoder_for(definition), resolve_file_system(
            shards_uri
        )
        storage_dtype = "<u2" if max(encoder.n_ids - 1, end_id) < 2**16 else "<u4"
        shard_name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.tfrecord"
        byte_offset = token_offset = 0
        with fs.open_output_stream(
            f"{directory}/{shard_name}", buffer_size=_READ_BYTES
        ) as shard:
            for chunk in (
                batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
            ):
                ids, boundaries = encoder.encode(chunk["text"], end_id)
                documents, entries = (
                    np.split(ids.astype(storage_dtype), boundaries[1:-1]),
                    [],
                )
                for doc_id, tokens in zip(chunk["key"].to_pylist(), documents):
                    size = shard.write(serialize(doc_id, tokens))
                    entries.append(
                        (
                            doc_id,
                            shard_name,
                            byte_offset,
                            size,
                            token_offset,
                            len(tokens),
                        )
                    )
                    byte_offset, token_offset = byte_offset + size, token_offset + len(
                        tokens
                    )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(_INDEX_SCHEMA))
                )

    # Sorting by source partition id too lets a large group of duplicate rows span several shards.
    (
        docs.select(
            col(key).cast("long").alias("key"), sanitize_text(text).alias("text")
        )
        .withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        .orderBy("key", "digest", "origin")
        .mapInArrow(write_shard, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet((folder / "index").path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, which gives each record's ``shard`` and its byte ``offset`` and ``size``."""
    index_folder = Folder(spark, path) / "index"
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        index_folder.path
    )


def _fetch_records(shards_uri: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the record for each index entry, fetching contiguous records in a single read."""
    fs, directory = resolve_file_system(shards_uri)
    shard_names = entries["shard"].to_numpy(zero_copy_only=False)
    starts = entries["offset"].to_numpy()
    ends = starts + entries["size"].to_numpy()
    splits = (
        np.flatnonzero(
            (shard_names[1:] != shard_names[:-1]) | (starts[1:] != ends[:-1])
        )
        + 1
    )
    for first, stop in pairwise([0, *splits, len(entries)]):
        base = starts[first]
        with fs.open_input_file(f"{directory}/{shard_names[first]}") as shard:
            data = shard.read_at(ends[stop - 1] - base, base)
        yield from (data[starts[i] - base : ends[i] - base] for i in range(first, stop))


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each stored document.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
    integers. With ``shuffle_seed``, documents are returned in a reproducible random order, which
    only requires shuffling the index. A corrupt record fails the read.
    """
    distribute_package(spark)
    index_df = read_index(spark, path)
    shards_uri = (Folder(spark, path) / "shards").uri
    tokens_per_shard = dict(sorted(index_df.groupBy("shard").sum("n_tokens").collect()))
    shard_starts = dict(
        zip(tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0))
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_by_size(batch["size"].to_numpy(), _READ_BYTES):
                entries, rows = batch[chunk_slice], []
                locations = zip(
                    entries["shard"].to_pylist(), entries["start_in_shard"].to_pylist()
                )
                for (shard, start), record in zip(
                    locations, _fetch_records(shards_uri, entries)
                ):
                    doc_id, ids = deserialize(record)
                    id_bytes = ids.astype(ID_TYPE).tobytes()
                    rows.append(
                        (doc_id, shard_starts[shard] + start, len(ids), id_bytes)
                    )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_DOCUMENT_SCHEMA))
                )

    if shuffle_seed is not None:
        index_df = index_df.orderBy(xxhash64(lit(shuffle_seed), "shard", "offset"))
    return index_df.mapInArrow(read_partition, from_arrow_schema(_DOCUMENT_SCHEMA))
