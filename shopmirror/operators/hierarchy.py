"""Traverse hierarchies with one ``parent`` per unique ``node``, of any depth and possibly cyclic.

Both operators use pointer jumping: each iteration doubles the distance to the ancestor a node
points at. A chain of length n takes about log2(n) iterations over one row per node, and no ancestor
list is built. Each iteration is checkpointed to shared storage, so a lost executor costs at most
one iteration. A checkpoint is deleted once the next one is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.operators.skew import null_safe_join
from shopmirror.storage.workspace import Workspace

ROOTED = "rooted"
BROKEN = "broken"
LOOP = "loop"


def trace_chains(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s ancestor chain and return its ``outcome``, ``top`` and ``depth``.

    ``top`` is the last existing node in the chain. A chain is 'rooted' if it ends at a null parent
    and 'broken' if it ends at an unknown one. A chain that enters a cycle is a 'loop' and has a
    null top and depth.
    """
    known_nodes = links.select(F.col("node").alias("known"))
    outcome = F.when(F.col("parent").isNull(), ROOTED).when(
        F.col("known").isNull(), BROKEN
    )
    initial_walks = links.join(
        known_nodes, F.col("parent") == F.col("known"), "left"
    ).select(
        "node",
        outcome.alias("outcome"),
        F.coalesce("known", "node").alias("top"),
        F.col("known").isNotNull().cast("long").alias("depth"),
    )
    is_unresolved = F.col("outcome").isNull()
    with Workspace(links.sparkSession) as workspace:
        walks = workspace.table(initial_walks)
        # Depths are contiguous, so if an iteration resolves no walks, the rest must lead to cycles.
        prev_n_unresolved, n_unresolved = None, walks.filter(is_unresolved).count()
        while n_unresolved not in (0, prev_n_unresolved):
            walks = workspace.advance(walks, _extend_walks(walks))
            prev_n_unresolved, n_unresolved = (
                n_unresolved,
                walks.filter(is_unresolved).count(),
            )
        workspace.keep(walks)
    return walks.select(
        "node",
        F.coalesce("outcome", F.lit(LOOP)).alias("outcome"),
        F.when(~is_unresolved, F.col("top")).alias("top"),
        F.when(~is_unresolved, F.col("depth")).alias("depth"),
    )


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each unresolved walk with the walk that starts at its current ``top`` node."""
    is_unresolved = F.col("outcome").isNull()
    ancestor_walks = walks.toDF("top", "next_outcome", "next_top", "next_depth")
    extended = (
        walks.filter(is_unresolved)
        .join(ancestor_walks, "top")
        .select(
            "node", "next_outcome", "next_top", F.col("depth") + F.col("next_depth")
        )
    )
    return walks.filter(~is_unresolved).union(extended)


def roll_up(links: DataFrame) -> DataFrame:
    """Return each ``node``'s own ``value`` and the ``size`` and ``total`` value of its subtree.

    A subtree is a node and all its descendants, each counted once. All nodes on a cycle therefore
    share one subtree.
    """
    initial_rollups = links.select(
        "node",
        "value",
        F.lit(1).cast("long").alias("size"),
        F.col("value").alias("total"),
        F.col("parent").alias("ahead"),
        F.col("node").alias("least"),
    )
    with Workspace(links.sparkSession) as workspace:
        # The set of pointer targets shrinks until only nodes on cycles remain. Once the minimum
        # visited node also converges, it is the same across a cycle and serves as the cycle id.
        rollups, prev_n_targets = workspace.table(initial_rollups), None
        while True:
            rollups = workspace.advance(rollups, _double_rollup_depth(rollups))
            n_targets, n_unconverged = (
                rollups.filter(F.col("ahead").isNotNull())
                .agg(F.count_distinct("ahead"), F.count_if("least_fell"))
                .first()
            )
            if n_targets == 0:
                return workspace.keep(rollups).select("node", "value", "size", "total")
            if n_targets == prev_n_targets and not n_unconverged:
                return _assign_cycle_totals(workspace.keep(rollups))
            prev_n_targets = n_targets


def _double_rollup_depth(rollups: DataFrame) -> DataFrame:
    """Extend each rollup from d to 2d levels, and its ``ahead`` pointer from d to 2d steps."""
    active = rollups.filter(F.col("ahead").isNotNull())
    descendant_totals = active.groupBy(F.col("ahead").alias("node")).agg(
        F.sum("size").alias("size_below"), F.sum("total").alias("total_below")
    )
    ancestors = rollups.select("node", "ahead", "least").toDF(
        "ahead", "next_ahead", "least_ahead"
    )
    inactive = rollups.filter(F.col("ahead").isNull())
    with_ancestors = active.join(ancestors, "ahead", "left").unionByName(
        inactive, allowMissingColumns=True
    )
    total = F.col("total") + F.coalesce("total_below", F.lit(0))
    return with_ancestors.join(descendant_totals, "node", "left").select(
        "node",
        "value",
        (F.col("size") + F.coalesce("size_below", F.lit(0))).alias("size"),
        total.alias("total"),
        F.col("next_ahead").alias("ahead"),
        F.least("least", "least_ahead").alias("least"),
        (F.col("least_ahead") < F.col("least")).alias("least_fell"),
        F.col("least_ahead").alias("loop"),
    )


def _assign_cycle_totals(rollups: DataFrame) -> DataFrame:
    """Set each cycle node's size and total to the aggregate of all nodes that reach its cycle.

    Pointer jumping traverses a cycle repeatedly, so the accumulated sums would overcount.
    """
    nodes_reaching_cycle = rollups.filter(F.col("ahead").isNotNull())
    cycle_totals = nodes_reaching_cycle.groupBy("loop").agg(
        F.count("*").alias("loop_size"), F.sum("value").alias("loop_total")
    )
    cycle_nodes = nodes_reaching_cycle.select(
        F.col("ahead").alias("node"), "loop"
    ).distinct()
    return rollups.join(
        null_safe_join(cycle_nodes, cycle_totals, ["loop"], "inner"), "node", "left"
    ).select(
        "node",
        "value",
        F.coalesce("loop_size", "size").alias("size"),
        F.coalesce("loop_total", "total").alias("total"),
    )
