"""Self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

Pairs of nodes at equal depth are traversed together. A pair and its subtrees are pruned as soon as
the Hamming distance between their prefixes exceeds the distance budget.

The budget grows with depth. Split a fingerprint into a ring of d + 1 blocks. If two fingerprints
differ in at most d bits, there is a starting block from which the first j blocks contain fewer than
j mismatches, for every j (the pigeonring principle; Qin and Xiao, 2018). The trie is therefore
traversed once per rotation, allowing no mismatches in the first block and one more per subsequent
block. This misses no pairs and avoids a candidate explosion in the dense upper levels of the trie.

Large node pairs are expanded as DataFrame rows. Once a pair is small enough, a single task
traverses it to the leaves.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
)

from custlens.functions.frames import union_by_name
from custlens.llm.frames import with_group_aggregates
from custlens.llm.texts import limit_arrow_batch_size
from custlens.llm.trie_walk import BITS, DistanceBudget, find_spanning_edges
from custlens.plans.lineage import store

FINGERPRINTS_PER_TASK = 2**16
BITS_PER_DESCENT = 4

# Grouping key for a node pair: the rotation, one node's prefix, and the XOR of the two prefixes.
_PAIR_KEY = ["turn", "path", "differing"]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return (node, other) edges with the same connectivity as all pairs within `max_distance`.

    The `fingerprint` column must be materialized, distinct and non-null. `fingerprints_per_task` is
    the largest node pair processed by a single task. It affects the plan but never the result.
    """
    if not 0 <= max_distance < BITS or fingerprints_per_task < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and task_fingerprints at least 2"
        )
    n_blocks = max_distance + 1
    depth = BITS // n_blocks
    budget = [(depth * (limit + 1), limit) for limit in range(max_distance)] + [
        (BITS, max_distance)
    ]
    rotations = explode(lit([block * BITS // n_blocks for block in range(n_blocks)]))
    members = fingerprints.select(
        "fingerprint", rotations.alias("turn"), lit(0).cast("long").alias("differing")
    ).withColumn("path", _fingerprint_prefix(depth))

    small_pairs = []
    while (
        not members.groupBy(_PAIR_KEY)
        .count()
        .filter(col("count") > fingerprints_per_task)
        .isEmpty()
    ):
        with_sizes = store(_with_pair_sizes(members, depth))
        small_pairs.append(with_sizes.filter(col("size") <= fingerprints_per_task))
        step = min(BITS_PER_DESCENT, BITS - depth)
        depth += step
        members = _expand_node_pairs(
            with_sizes.filter(col("size") > fingerprints_per_task), step, depth, budget
        )

    pairs = union_by_name(members, *small_pairs).groupBy(_PAIR_KEY)
    candidate_groups = pairs.agg(collect_list("fingerprint").alias("fingerprints"))
    limit_arrow_batch_size(fingerprints.sparkSession)
    return candidate_groups.filter(size("fingerprints") > 1).mapInArrow(
        lambda batches: (
            find_spanning_edges(batch, budget) for batch in batches if len(batch)
        ),
        "node long, other long",
    )


def _fingerprint_prefix(depth: int) -> Column:
    """Mask the rotated fingerprint to its top `depth` bits, without shifting them."""
    rotated = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    return rotated.bitwiseAND(lit(-1 << (BITS - depth)).cast("long"))


def _with_pair_sizes(members: DataFrame, depth: int) -> DataFrame:
    """Add each node pair's `size` to its members, dropping pairs where either node is empty."""
    has_both_nodes = F.min(_fingerprint_prefix(depth)) != F.max(
        _fingerprint_prefix(depth)
    )
    with_sizes = with_group_aggregates(
        members, _PAIR_KEY, "fingerprint", size=count("*"), both=has_both_nodes
    )
    return with_sizes.filter((col("differing") == 0) | col("both")).drop("both")


def _expand_node_pairs(
    members: DataFrame, step: int, depth: int, budget: DistanceBudget
) -> DataFrame:
    """Descend `step` bits to `depth`, assigning each fingerprint to every pair within budget."""
    exploded = members.withColumn("flips", explode(sequence(lit(0), lit(2**step - 1))))
    diff_mask = col("differing").bitwiseOR(
        shiftleft(col("flips").cast("long"), BITS - depth)
    )
    budget_checks = (
        bit_count(shiftrightunsigned(diff_mask, BITS - prefix_length)) <= limit
        for prefix_length, limit in budget
    )
    prefix = least(
        _fingerprint_prefix(depth), _fingerprint_prefix(depth).bitwiseXOR(diff_mask)
    )
    return exploded.filter(functools.reduce(operator.and_, budget_checks)).select(
        "fingerprint", "turn", diff_mask.alias("differing"), prefix.alias("path")
    )
