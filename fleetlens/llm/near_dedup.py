"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetlens.llm.annotation import annotate
from fleetlens.llm.batches import slice_batches_by_key, run_offsets
from fleetlens.llm.chosen_path import SIGNATURE_SIZE, leaves
from fleetlens.llm.corpus import join_annotations, document_key, select_distinct_by_key
from fleetlens.llm.shingles import ShingleSets
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.rows import get_latest_per_key, prepare_skew_join
from fleetlens.sources.staging import stage, stage_with_count, stage_with_cleanup

# Per-document overhead, in shingles, added when sizing blocks to account for the document's row in the matrix.
_DOCUMENT_WEIGHT = 1000
# In multi-block groups, one in this many documents is replicated to a second block to connect the blocks.
_CROSS_BLOCK_SAMPLE_SIZE = 8


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their distinct shingles of ``shingle_words`` words is at
    least ``min_percent``. The number of trees is chosen so that a pair exactly at the threshold is found with
    probability ``recall``; more similar pairs are far less likely to be missed. Nodes with up to ``leaf_size``
    documents are compared exhaustively, and each task compares about ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    min_percent: int = 75
    recall: float = 0.9999
    leaf_size: int = 500
    block_shingles: int = 600_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent above 0 and at most 100"
            )


def find_near_duplicates(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (lowest id in the connected component) and ``kept`` (true for that id).

    Documents with identical shingle sets are linked up front and reduced to one representative. Chosen-path trees
    then generate candidates, and every link is verified against the full sets. Tasks emit one link per document
    rather than per pair, so the cost of a near-duplicate cluster is linear in its size.

    Texts that are null or contain no words have no shingles and are never linked. Rows with a null id are kept, with
    a null component. Rows that share an id are treated as one document with the links of all their texts.
    """
    return join_annotations(
        docs,
        stage_with_cleanup(
            docs.sparkSession,
            lambda: _compute_dedup_results(docs.select("doc_id", "text"), search),
        ),
    )


def deduplicate_documents(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged, with one row per distinct id and text."""
    dedup_results = stage_with_cleanup(
        docs.sparkSession,
        lambda: _compute_dedup_results(docs.select("doc_id", "text"), search),
    )
    return select_distinct_by_key(docs, dedup_results.where("kept").select("key"))


def _compute_dedup_results(texts: DataFrame, search: SearchConfig) -> DataFrame:
    sketches = stage(_compute_sketches(texts, search.shingle_words))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = stage(
        valid_sketches.groupBy("digest", "n_shingles", "tokens").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    representatives = distinct_sketches.select("digest", col("doc_id").alias("b"))
    exact_links = stage(
        valid_sketches.join(representatives, "digest")
        .where("doc_id != b")
        .select(col("doc_id").alias("a"), "b")
    )
    members = stage(_candidate_groups(distinct_sketches, search).join(texts, "doc_id"))
    components = _compute_components(
        exact_links.union(_links_within_blocks(_primary_block_rows(members), search))
    )
    results = _with_component_id(
        sketches.select("key", "doc_id", "n_shingles").distinct(), components
    )
    if (
        cross_block_links := _links_across_blocks(
            members.where("blocks > 1"), components, search
        )
    ) is not None:
        results = _with_component_id(
            results.withColumnRenamed("component_id", "part"),
            _compute_components(cross_block_links),
            "part",
        )
    return results.select(
        "key",
        "n_shingles",
        "component_id",
        expr("component_id <=> doc_id").alias("kept"),
    )


def _compute_components(links: DataFrame) -> DataFrame:
    return stage(connected_components(links).select("vertex", "component"))


def _with_component_id(
    df: DataFrame,
    components: DataFrame,
    id_col: str = "doc_id",
    output_col: str = "component_id",
) -> DataFrame:
    """Add the component id for each value of ``id_col``, defaulting to the id itself if it has no links."""
    return df.join(components.toDF(id_col, output_col), id_col, "left").withColumn(
        output_col, coalesce(output_col, id_col)
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        tokens = shingle_sets.minwise_tokens(SIGNATURE_SIZE).view(np.int32)
        return {
            "n_shingles": shingle_sets.sizes(),
            "digest": shingle_sets.digests(),
            "tokens": list(tokens),
        }

    keyed_texts = texts.withColumn("key", document_key())
    return annotate(
        keyed_texts,
        sketch_batch,
        "n_shingles bigint, digest binary, tokens array<int>",
        1 << 19,
    ).drop("text")


def _candidate_groups(sketches: DataFrame, search: SearchConfig) -> DataFrame:
    """Merge leaves with the same ``first`` member into one candidate group, since most leaves recur across trees."""
    weighted = sketches.select(
        "doc_id", (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"), "tokens"
    )
    groups = leaves(
        weighted, search.min_percent / 100, search.recall, search.leaf_size
    ).distinct()
    return _assign_blocks(stage(groups), search.block_shingles)


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each group into blocks of about ``block_size``, adding ``blocks`` (count) and ``block`` (index)."""
    block_counts = (
        members.groupBy("first")
        .agg(ceil(F.sum("weight") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    members_with_counts = members.join(
        prepare_skew_join(block_counts, "first"), "first", "left"
    ).fillna({"blocks": 1})
    return members_with_counts.withColumn("block", _hash_bucket("block", col("blocks")))


def _hash_bucket(salt: str, num_buckets: Column) -> Column:
    return pmod(xxhash64(lit(salt), "first", "doc_id"), num_buckets)


def _primary_block_rows(members: DataFrame) -> DataFrame:
    replica_block = when(
        _hash_bucket("visitor", lit(_CROSS_BLOCK_SAMPLE_SIZE)) == 0,
        _hash_bucket("visited", col("blocks")),
    )
    assignments = members.withColumn(
        "block", explode(array_distinct(array_compact(array("block", replica_block))))
    )
    return assignments.select(
        xxhash64("first", "block").alias("block"), "doc_id", "text"
    )


def _links_across_blocks(
    members: DataFrame, components: DataFrame, search: SearchConfig
) -> DataFrame | None:
    """Return links between components that were missed by splitting groups into blocks, or None if none can exist.

    Pairs within a group's largest component are already connected. The remaining members are split into block-sized
    partitions (``party``), and each partition is compared with every block of the group.
    """
    labelled, member_count = stage_with_count(
        _with_component_id(members.select("first", "doc_id", "weight"), components)
    )
    if not member_count:
        return None
    group_cols = ["first", "component_id"]
    largest_components = get_latest_per_key(
        labelled.groupBy(group_cols).count(), ["first"], ["count", "component_id"]
    )
    remaining = _assign_blocks(
        labelled.join(
            prepare_skew_join(largest_components, *group_cols), group_cols, "left_anti"
        ),
        search.block_shingles,
    )
    partitions, remaining_count = stage_with_count(
        remaining.selectExpr("first", "doc_id", "blocks AS parties", "block AS party")
    )
    if not remaining_count:
        return None
    block_members = members.join(
        prepare_skew_join(partitions.select("first", "parties").distinct(), "first"),
        "first",
    )
    partition_members = members.join(partitions, ["first", "doc_id"])
    assignments = block_members.withColumn(
        "party", _explode_range("parties")
    ).unionByName(partition_members.withColumn("block", _explode_range("blocks")))
    comparison_blocks = assignments.select(
        xxhash64("first", "block", "party").alias("block"), "doc_id", "text"
    )
    links = _links_within_blocks(comparison_blocks, search).toDF("one", "other")
    return _with_component_id(
        _with_component_id(links, components, "one", "a"), components, "other", "b"
    ).select("a", "b")


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _links_within_blocks(blocks: DataFrame, search: SearchConfig) -> DataFrame:
    """Compute exact similarities within each block and link each document to the first one in its local component."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, "block", "text", 1 << 20):
            shingle_sets, block_offsets = ShingleSets.of(
                batch["text"], search.shingle_words
            ), run_offsets(batch["block"].to_numpy())
            representatives = [
                start + shingle_sets.part(start, end).leaders(search.min_percent)
                for start, end in pairwise(block_offsets)
            ]
            yield pa.record_batch(
                {
                    "a": batch["doc_id"],
                    "b": batch["doc_id"].take(np.concatenate(representatives)),
                }
            )

    id_type = blocks.schema["doc_id"].dataType.simpleString()
    partitioned = blocks.repartition("block").sortWithinPartitions("block", "doc_id")
    return partitioned.mapInArrow(find_links, f"a {id_type}, b {id_type}").where(
        "a != b"
    )
