"""A read-only string key-value store backed by memory-mapped arrays sorted by 64-bit hash.

Lookups run a vectorized binary search over the hashes and then compare the stored key, so hash
collisions never return a wrong value. All workers on a host share one copy of the pages, and only
the pages that lookups access are read.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from xxhash import xxh64_intdigest

from starmart.llm.workers import resolve_file_system, distribute_package
from starmart.storage import scratch

SHARD_BYTES = 64 * 1024**2

# Must match the seed of Spark's xxhash64, which hashes the keys when the arrays are built.
_SEED = 42
_OVERHEAD_BYTES = 16


def compute_size_bytes(entries: DataFrame) -> int:
    """Compute the array size in bytes for a DataFrame with ``key`` and ``value`` columns."""
    entry_size = octet_length("key") + octet_length("value") + _OVERHEAD_BYTES
    return entries.agg(F.sum(entry_size)).first()[0] or 0


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


@dataclass(frozen=True)
class DigestArray:
    """Handle to the hash-partitioned arrays. A key's shard is its digest modulo ``n_shards``."""

    folder: str
    files: Mapping[int, str]
    n_shards: int
    digest_mask: int

    @classmethod
    def build(
        cls, entries: DataFrame, shard_bytes: int = SHARD_BYTES, digest_mask: int = -1
    ) -> "DigestArray":
        """Write ``key`` and ``value`` rows to shard files from the executors. Keys must be unique.

        ``digest_mask`` selects which hash bits are used; the default is all 64.
        """
        spark = entries.sparkSession
        distribute_package(spark)
        folder = scratch.create_scratch_folder(spark, "digests").uri
        n_shards = compute_size_bytes(entries) // shard_bytes + 1

        def write_shard(table: pa.Table) -> pa.Table:
            name, (fs, directory) = f"{uuid.uuid4().hex}.arrow", resolve_file_system(
                folder
            )
            sorted_table = (
                table.drop_columns("shard").sort_by("digest").combine_chunks()
            )
            with (
                fs.open_output_stream(f"{directory}/{name}") as stream,
                pa.ipc.new_file(stream, sorted_table.schema) as writer,
            ):
                writer.write_table(sorted_table)
            return pa.table({"shard": table["shard"][:1], "file": [name]})

        digest = xxhash64("key").bitwiseAND(digest_mask)
        shard_files = dict(
            entries.select(digest.alias("digest"), "key", "value")
            .withColumn("shard", pmod("digest", lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(write_shard, "shard long, file string")
            .collect()
        )
        if not _is_mounted(folder):
            for name in shard_files.values():
                spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(folder, shard_files, n_shards, digest_mask)

    def _mapped(self, name: str) -> pa.RecordBatch:
        """Memory-map a shard in place if its folder is mounted, else from the executor's copy."""
        uri = f"{self.folder}/{name}"
        path = resolve_file_system(uri)[1] if _is_mounted(uri) else SparkFiles.get(name)
        return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)

    def get_all(self, keys: list[str]) -> dict[str, str]:
        """Look up a batch of keys, omitting missing keys from the result."""
        hashes = np.fromiter(
            (xxh64_intdigest(key.encode(), _SEED) for key in keys), np.uint64
        )
        digests = hashes.view(np.int64) & self.digest_mask
        lookup_keys = pa.array(keys, pa.string())
        shard_ids, results = digests % self.n_shards, {}
        for shard_id in self.files.keys() & np.unique(shard_ids).tolist():
            shard, key_indices = self._mapped(self.files[shard_id]), np.flatnonzero(
                shard_ids == shard_id
            )
            shard_digests = shard["digest"].to_numpy()
            pos, end = (
                shard_digests.searchsorted(digests[key_indices], side)
                for side in ("left", "right")
            )
            while (has_more := pos < end).any():
                key_indices, pos, end = (
                    key_indices[has_more],
                    pos[has_more],
                    end[has_more],
                )
                rows = shard.take(pos)
                rows = rows.filter(pc.equal(rows["key"], lookup_keys.take(key_indices)))
                results.update(zip(rows["key"].to_pylist(), rows["value"].to_pylist()))
                pos = pos + 1
        return results
