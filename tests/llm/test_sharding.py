"""Tests for jump consistent hashing against the published algorithm, and for slot assignment within shards."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from letmill.llm import reports, sharding
from tests.llm.corpus import spark_xxhash64
from tests.support import assert_same_rows, rows_of


def jump_consistent_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize(
    "shards, usual_jumps", [(1, 32), (24, 32), (1_000_000, 32), (1000, 2)]
)
def test_jump_hash_matches_reference(spark, monkeypatch, shards, usual_jumps):
    monkeypatch.setattr(sharding, "USUAL_JUMPS", usual_jumps)
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    assert dict(
        keys_df.select("key", sharding.jump_hash(col("key"), shards)).collect()
    ) == {key: jump_consistent_hash(key, shards) for key in keys}


def test_slots_are_contiguous_and_resharding_moves_rows_only_to_new_shard(
    spark, corpus_dir, corpus
):
    rows = rows_of(reports.shard_documents(spark, corpus_dir))
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        assert [row["shard"], row["grown_shard"]] == [
            jump_consistent_hash(spark_xxhash64(row["doc_id"]), num_shards)
            for num_shards in (24, 25)
        ]
        assert row["grown_shard"] in (row["shard"], 24)
    assert sorted(slots_by_shard) == list(range(24)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert 0.02 < sum(row["grown_shard"] == 24 for row in rows) / len(rows) < 0.06
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    expected = [
        {"doc_id": doc_id, "size": len(data) + 8, "text_crc32": zlib.crc32(data)}
        for doc_id, data in encoded_docs
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )


def test_hot_key_maps_to_one_shard_regardless_of_partitioning(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, string(id)) AS source"
    )
    sharded = sharding.assign_shards(docs, 4, key="source")
    assert_same_rows(
        sharded, sharding.assign_shards(docs.repartition(7), 4, key="source")
    )
    assert sharded.filter("source IS NULL").select("shard").distinct().count() == 1
    sharding.write_shards(sharded, str(tmp_path / "shards"), rows_per_file=200)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 3000 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_splits_skewed_ids_into_chunks_and_keeps_slots_contiguous(spark):
    doc_id_expr = (
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 10 = 1 THEN 7 ELSE id END AS doc_id"
    )
    docs = spark.range(0, 6000, 1, 3).selectExpr(
        doc_id_expr, "'same' AS count", "1 AS `a.b`"
    )
    chunk_sizes = (
        sharding._split_skewed_ties(docs, xxhash64("doc_id"), "piece", 100)
        .groupBy("doc_id", "piece")
        .count()
    )
    assert max(row["count"] for row in rows_of(chunk_sizes)) <= 100

    rows = rows_of(sharding.assign_shards(docs, 4, piece_rows=100))
    slots_by_group = defaultdict(list)
    for row in rows:
        slots_by_group["shard", row["shard"]].append(row["slot"])
        slots_by_group["id", row["doc_id"]].append(row["slot"])
    assert len(rows) == 6000 and all(
        min(slots_by_group["shard", shard]) == 0 for shard in range(4)
    )
    assert all(
        sorted(slots) == list(range(min(slots), max(slots) + 1))
        for slots in slots_by_group.values()
    )
    assert_same_rows(
        sharding.assign_shards(docs.repartition(7), 4, piece_rows=100), rows
    )
