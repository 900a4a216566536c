"""Tests for binary record framing, round trips, shuffled reads and corruption detection."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from starmart.llm import queries
from starmart.llm.framing import (
    CorruptRecordError,
    crc32c,
    encode_record,
    decode_record,
)
from starmart.llm.records import read_index, read_records, write_records
from tests.llm.corpus import plain_ids, with_conflicting_columns
from tests.support import assert_same_rows


@given(st.binary(max_size=40), st.integers(0, 30))
@settings(deadline=None, database=None)
def test_crc32c_matches_bitwise_reference(chunk, repeats):
    crc = 0xFFFFFFFF
    for byte in chunk * repeats:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    assert crc32c(chunk * repeats) == crc ^ 0xFFFFFFFF


def test_checksum_and_framing_match_known_values():
    assert crc32c(b"123456789") == 0xE3069283
    assert encode_record(b"").hex() == "00" * 8 + "29039807" + "d8ea82a2"


def test_detects_truncation_and_corruption_at_every_offset():
    record = encode_record(b"payload")
    assert decode_record(record) == b"payload"
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


@pytest.fixture
def folder(odd_docs, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = tmp_path / "token records"
    write_records(
        with_conflicting_columns(odd_docs, "key", "origin"), str(path), end_id=2
    )
    return path


def test_round_trip_with_ordered_and_shuffled_reads(spark, folder, odd_rows):
    (folder / "shards" / "00000001-lost-attempt.tfrecord").write_bytes(b"half a reco")
    assert read_index(spark, str(folder)).select("shard").distinct().count() > 1
    ordered = read_records(spark, str(folder)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in ordered],
        [(doc_id, [*plain_ids(text), 2]) for doc_id, text in odd_rows],
    )
    doc_ids = [row.doc_id for row in ordered]
    token_counts = [row.n_tokens for row in ordered]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in ordered] == np.cumsum([0, *token_counts[:-1]]).tolist()

    shuffled = read_records(spark, str(folder), shuffle_seed=1).collect()
    assert (
        shuffled != ordered and sorted(shuffled, key=lambda row: row.start) == ordered
    )
    assert shuffled == read_records(spark, str(folder), shuffle_seed=1).collect()


def test_rejects_overwrite_and_corrupt_shard(spark, folder, odd_docs):
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(odd_docs, str(folder), end_id=2)
    shard = max((folder / "shards").iterdir(), key=lambda file: file.stat().st_size)
    shard.write_bytes(shard.read_bytes()[:-9] + b"corrupted")
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, str(folder)).collect()


def test_supports_token_ids_wider_than_16_bits(spark, odd_docs, tmp_path):
    write_records(odd_docs.filter("doc_id = 23"), str(tmp_path), end_id=70_000)
    (row,) = read_records(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [*plain_ids("One"), 70_000]


def test_empty_input_round_trips(spark, no_docs, tmp_path):
    write_records(no_docs, str(tmp_path), end_id=2)
    assert read_records(spark, str(tmp_path)).collect() == []


def test_token_records_query_matches_reference(spark, sample, sample_texts):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_records(spark, sample), expected)
