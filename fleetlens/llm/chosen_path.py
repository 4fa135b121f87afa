"""Chosen-path trees, which group similar sets into leaves as candidates for a similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). A node's path selects a few
MinHash tokens for each of its branches, and members are routed to the child keyed by their values for those tokens.
Similar sets agree on most tokens and are likely to share a child, while dissimilar sets are quickly separated.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetlens.operators.rows import prepare_skew_join, union_all
from fleetlens.sources.staging import stage, stage_with_count

SIGNATURE_SIZE = 128
NUM_BRANCHES = 6
_SKETCH_BITS = 64


def tokens_per_branch(similarity: float) -> int:
    """Return the largest token count (up to 8) with a per-branch collision probability of at least 0.4, or else 1."""
    return max((count for count in range(1, 9) if similarity**count >= 0.4), default=1)


def trees_needed(similarity: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` for pairs of this similarity, regardless of tree depth."""
    match_probs, miss_probs = [], []
    for matches in range(SIGNATURE_SIZE + 1):
        match_probs.append(
            math.comb(SIGNATURE_SIZE, matches)
            * similarity**matches
            * (1 - similarity) ** (SIGNATURE_SIZE - matches)
        )
        collision_prob, miss_prob = (matches / SIGNATURE_SIZE) ** tokens_per_branch(
            similarity
        ), 0.0
        # The nodes containing both sets form a branching process; this converges to its extinction probability.
        for _ in range(100):
            miss_prob = (
                1 - collision_prob + collision_prob * miss_prob
            ) ** NUM_BRANCHES
        miss_probs.append(miss_prob)
    for num_trees in range(1, 65):
        if (
            sum(
                prob * miss_prob**num_trees
                for prob, miss_prob in zip(match_probs, miss_probs)
            )
            <= 1 - recall
        ):
            return num_trees
    raise ValueError(
        f"a recall of {recall} is out of reach at a similarity of {similarity}"
    )


def leaves(
    sketches: DataFrame, similarity: float, recall: float, leaf_size: int
) -> DataFrame:
    """Group ``sketches (doc_id, weight, tokens)`` into non-singleton leaves, as ``(first, doc_id, weight)`` rows.

    ``first`` is the leaf's minimum id. A node becomes a leaf once it has at most ``leaf_size`` members, or if they
    are so similar that splitting would increase the number of candidate pairs; such a leaf can be of any size. Each
    level of all trees is an aggregation and a join on narrow rows, so no node is ever collected into a single task.
    """
    num_tokens = tokens_per_branch(similarity)
    is_large = col("size") > leaf_size
    members = sketches.withColumn(
        "node", explode(sequence(lit(1), lit(trees_needed(similarity, recall))))
    )
    leaf_dfs = []
    while True:
        children = members.select(
            "doc_id", "weight", explode(_child_nodes(num_tokens)).alias("node")
        )
        sizes = children.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
        assigned, num_large = stage_with_count(
            children.join(prepare_skew_join(sizes.where("size > 1"), "node"), "node"),
            is_large,
        )
        leaf_dfs.append(assigned.where(~is_large))
        if not num_large:
            break
        memberships = (
            assigned.where(is_large)
            .select("node", "first", "doc_id")
            .repartition("doc_id")
            .distinct()
        )
        oversized = stage(memberships.join(sketches, "doc_id"))
        growth = oversized.groupBy("node").agg(
            (NUM_BRANCHES * F.pow(_mean_similarity(), num_tokens)).alias("growth")
        )
        nodes_to_split, num_to_split = stage_with_count(
            growth.where("growth < 1").select("node")
        )
        leaf_dfs.append(oversized.join(nodes_to_split, "node", "left_anti"))
        if not num_to_split:
            break
        members = oversized.join(nodes_to_split, "node", "left_semi")
        sketches = members.select(sketches.columns).repartition("doc_id").distinct()
    return union_all(df.select("first", "doc_id", "weight") for df in leaf_dfs)


def _child_nodes(num_tokens: int) -> Column:
    """Return the ids of the children that a member of ``node`` is routed to, one per branch."""
    seeds = itertools.count()

    def sample_token() -> Column:
        return col("tokens")[
            pmod(xxhash64("node", lit(next(seeds))), lit(SIGNATURE_SIZE)).cast("int")
        ]

    return array(
        *(
            xxhash64("node", lit(n), *(sample_token() for _ in range(num_tokens)))
            for n in range(NUM_BRANCHES)
        )
    )


def _mean_similarity() -> Column:
    """Return an aggregate that estimates mean pairwise similarity from sums that merge across partitions.

    Each token is hashed to a random sign, so the expected product of two sets' signs equals their similarity.
    Squaring the sum of the signs covers the products of all pairs.
    """
    squares = " + ".join(
        f"pow(sum((hash(tokens[{n}]) & 2) - 1), 2)" for n in range(_SKETCH_BITS)
    )
    return expr(
        f"greatest(0, try_divide(({squares}) / {_SKETCH_BITS} / count(*) - 1, count(*) - 1))"
    )
