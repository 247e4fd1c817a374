import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from shelfgap.llm import jobs
from shelfgap.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOC_SCHEMA, has_native_plan
from tests.tables import make_df


def count_rows_per_shard(rows) -> Counter:
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    return shard_sizes


@pytest.mark.parametrize(("slack", "capacity"), [(0.0, 500), (0.125, 563)])
def test_hash_ring_probing_skips_only_full_shards(spark, slack, capacity):
    sharded_df = assign_shards(
        spark.range(3000), 6, key="id", virtual_nodes=4, slack=slack
    )
    rows, (positions, owners) = sharded_df.withColumn(
        "position", xxhash64("id")
    ).collect(), build_hash_ring(6, 4)
    shard_sizes = count_rows_per_shard(rows)
    skipped_shards = set()
    for row in rows:
        probe_order = (owners * 2)[bisect_left(positions, row.position) :]
        skipped_shards.update(probe_order[: probe_order.index(row.shard)])
    assert has_native_plan(sharded_df)
    assert (
        {shard_sizes[shard] for shard in skipped_shards}
        == {max(shard_sizes.values())}
        == {capacity}
    )


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(row_count: int, shard_count: int) -> dict:
        return dict(
            assign_shards(spark.range(row_count), shard_count, key="id")
            .select("id", "shard")
            .collect()
        )

    before = get_assignments(24_000, 24)
    for after, max_moved_fraction in (
        (get_assignments(24_000, 25), 0.09),
        (get_assignments(24_240, 24), 0.02),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_hot_key_and_edge_case_rows_are_balanced_independently_of_partitioning(spark):
    rows = (
        [(7, "copy")] * 12_000
        + [(None, str(n)) for n in range(50)]
        + [(1, None), (2, ""), (3, "x" * 10**6)]
    )
    docs_df = make_df(spark, DOC_SCHEMA, rows).selectExpr(
        "*", "'mine' AS arc", "'old' AS shard"
    )
    sharded_df = assign_shards(docs_df, 5)
    assert sharded_df.columns == ["doc_id", "text", "arc", "shard", "slot"]
    assert sorted(count_rows_per_shard(sharded_df.collect()).values()) == [
        2410,
        2410,
        2411,
        2411,
        2411,
    ]
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert_rows_equal(assign_shards(docs_df.repartition(7), 5), sharded_df)
    assert_rows_equal(assign_shards(docs_df.limit(0), 5), [])


def test_write_shards_limits_rows_per_file(spark, out_dir):
    sharded_df = assign_shards(spark.range(100), 4, key="id")
    write_shards(sharded_df, out_dir, rows_per_file=10)
    written_df = spark.read.parquet(out_dir)
    assert len(written_df.inputFiles()) == 12
    assert_rows_equal(written_df.select(*sharded_df.columns), sharded_df)


def test_shard_assignment_job_assigns_every_document(spark, sample_dir, sample_sql):
    sharded_df = jobs.shard_assignment(spark, sample_dir)
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in sample_sql("SELECT doc_id, text FROM documents")
    ]
    assert_rows_equal(
        sharded_df.drop("shard", "slot"),
        [
            (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
            for doc_id, data in encoded_docs
        ],
    )
    shard_sizes = count_rows_per_shard(sharded_df.collect())
    assert (
        set(shard_sizes) == set(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
