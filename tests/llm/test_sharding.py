import functools
import random
import zlib
from collections import Counter, defaultdict

import pytest

from fleetlens.llm import queries
from fleetlens.llm.sharding import assign_shards, write_shards
from tests.llm.samples import by_id, read_document_texts


def create_sizes_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "doc_id bigint, size bigint, family string"
    )


@functools.cache
def least_capacity(sizes, shards):
    if shards == 1 or not sizes:
        return sum(sizes)
    return min(
        max(sum(sizes[:n]), least_capacity(sizes[n:], shards - 1))
        for n in range(1, len(sizes) + 1)
    )


def shard_totals(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "seed, groups, shards, largest",
    [(1, 90, 7, 50), (2, 60, 16, 4000), (3, 3, 5, 9), (4, 9, 1, 9)],
)
def test_minimizes_max_shard_size(
    spark, many_partitions, seed, groups, shards, largest
):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 60) for _ in range(groups)]
    sizes[rng.randrange(groups)] = largest
    input_rows = [
        (n + copy_index * groups, size, f"f{n}")
        for n, size in enumerate(sizes)
        for copy_index in (0, 1)
    ]
    rows = by_id(
        assign_shards(
            create_sizes_df(spark, input_rows), shards, "size", "family", page_groups=2
        )
    )
    assert max(shard_totals(rows).values()) == 2 * least_capacity(tuple(sizes), shards)
    assert sorted(shard_totals(rows)) == list(range(min(shards, groups)))
    original_shards = [row.shard for row in rows[:groups]]
    duplicate_shards = [row.shard for row in rows[groups:]]
    assert original_shards == duplicate_shards == sorted(original_shards)
    assert_slots_are_contiguous(rows)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    edge_case_rows = [
        (None, None, None),
        (1, -5, None),
        (2, 7, "a"),
        (2, 7, "a"),
        (3, 14, "b"),
        (4, 0, "c"),
    ]
    sharded_df = assign_shards(
        create_sizes_df(spark, edge_case_rows).selectExpr(
            "*", "'x' AS shard", "1 AS `row`"
        ),
        2,
        "size",
        "family",
    )
    assert sharded_df.columns == ["doc_id", "size", "family", "row", "shard", "slot"]
    assert [row.shard for row in by_id(sharded_df)] == [0, 0, 0, 0, 1, 1]
    assert_slots_are_contiguous(sharded_df.collect())
    assert assign_shards(create_sizes_df(spark, []), 4, "size", "family").isEmpty()


def test_output_is_partitioned_by_shard(spark, out):
    write_shards(
        assign_shards(
            create_sizes_df(spark, ((n, 1, str(n)) for n in range(6))),
            3,
            "size",
            "family",
        ),
        out,
    )
    assert [row.doc_id for row in by_id(spark.read.parquet(f"{out}/shard=1"))] == [2, 3]


def test_balanced_shards_on_sample_corpus(spark, sample_corpus):
    rows = by_id(queries.balanced_shards(spark, sample_corpus))
    texts = read_document_texts(sample_corpus)
    assert [row[1:3] for row in rows] == [
        (len(text.encode()) + 1, zlib.crc32(text.encode())) for text in texts
    ]
    assert len({(text, row.shard) for text, row in zip(texts, rows)}) == len(set(texts))
    assert len(shard_totals(rows)) == 16 and max(
        shard_totals(rows).values()
    ) < 1.3 * min(shard_totals(rows).values())
    assert_slots_are_contiguous(rows)
