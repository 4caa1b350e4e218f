"""Compare multi-step operators with brute-force results, using thresholds low enough to trigger."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from shopmirror.errors import SchemaMismatchError
from shopmirror.operators.changelog import (
    apply_changes,
    daily_net_changes,
    build_version_history,
)
from shopmirror.operators.hierarchy import roll_up, trace_chains
from shopmirror.operators.pairs import top_pairs
from shopmirror.operators.ranking import with_position
from tests.support import assert_rows, settings

CHANGE_LOG_SCHEMA = (
    "change_id long, changed_at timestamp_ntz, op string, k int, v string"
)


def random_change_log(seed):
    """Return an initial state and a random change log that includes duplicate events.

    Timestamps are out of order relative to change IDs, and about a third of events share one key.
    """
    rng = Random(seed)
    changes = [
        (
            change_id,
            datetime(2006, 4, 1) + timedelta(hours=rng.randrange(120)),
            rng.choice("IUUD"),
            rng.choice([0, 0, 0, 1, 2, 3, 4, 5, None]),
            rng.choice([None, "a"]),
        )
        for change_id in rng.sample(range(-1000, 1000), 150)
    ]
    return {0: "a", 1: None, None: "a", 9: "untouched"}, changes + rng.choices(
        changes, k=30
    )


def replay(initial_state, changes):
    state = dict(initial_state)
    for _, _, op, key, value in sorted(set(changes)):
        state = (
            {k: v for k, v in state.items() if k != key}
            if op == "D"
            else state | {key: value}
        )
    return state


@pytest.mark.parametrize("slices", [1, 7, 200])
def test_version_history_is_independent_of_slice_count(spark, slices):
    initial_state, changes = random_change_log(slices)
    history = defaultdict(
        list, {key: [((value,), None)] for key, value in initial_state.items()}
    )
    for _, changed_at, op, key, value in sorted(set(changes)):
        state = None if op == "D" else (value,)
        if state != (history[key][-1][0] if history[key] else None):
            history[key].append((state, changed_at))
    expected = []
    for key, transitions in history.items():
        end_times = [changed_at for _, changed_at in transitions[1:]] + [None]
        versions = [
            (state, valid_from, valid_to)
            for (state, valid_from), valid_to in zip(transitions, end_times)
            if state
        ]
        expected += [
            (key, *state, version, *period)
            for version, (state, *period) in enumerate(versions, 1)
        ]

    base_df = spark.createDataFrame(list(initial_state.items()), "k int, v string")
    change_log_df = spark.createDataFrame(changes, CHANGE_LOG_SCHEMA)
    assert_rows(build_version_history(base_df, change_log_df, ["k"], slices), expected)


def test_daily_net_changes_match_daily_replay(spark):
    initial_state, changes = random_change_log(3)
    expected, previous = [], initial_state
    for day in sorted({change[1].date() for change in changes}):
        current = replay(
            initial_state, [change for change in changes if change[1].date() <= day]
        )
        update_count = sum(
            previous[key] != current[key] for key in previous.keys() & current.keys()
        )
        expected.append(
            (
                day,
                len(current.keys() - previous),
                update_count,
                len(previous.keys() - current),
                len(current),
            )
        )
        previous = current

    base_df = spark.createDataFrame(list(initial_state.items()), "k int, v string")
    change_log_df = spark.createDataFrame(changes, CHANGE_LOG_SCHEMA)
    assert_rows(daily_net_changes(base_df, change_log_df, ["k"]), expected)
    assert_rows(apply_changes(base_df, change_log_df, ["k"]), list(previous.items()))


def test_apply_changes_rejects_schema_mismatch(spark):
    base_df = spark.createDataFrame([], "k int, v int")
    change_log_df = spark.createDataFrame([], CHANGE_LOG_SCHEMA)
    with pytest.raises(SchemaMismatchError, match="v is string against int"):
        apply_changes(base_df, change_log_df, ["k"])


def make_edge_case_hierarchy():
    """Build a parent map with long rooted and orphaned chains, varied cycles and random edges."""
    rng = Random(5)
    parents = {0: None, 100: 9999}
    parents |= {node: node - 1 for node in [*range(1, 34), *range(101, 110)]}
    for first_node, size in ((200, 1), (210, 2), (220, 8), (300, 37)):
        cycle = rng.sample(range(first_node, first_node + size), size)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    parents |= {-1: 305} | {node: node + 1 for node in range(-20, -1)}
    extra_nodes = range(400, 480)
    return parents | {
        node: rng.choice([*parents, *extra_nodes]) for node in extra_nodes
    }


@pytest.mark.parametrize(
    "parents",
    [
        make_edge_case_hierarchy(),
        {node: (node + 1) % 21 for node in range(21)},
        {1: None, 2: 1, 3: 1, 4: 3, 5: 77},
    ],
    ids=["tangle", "one loop", "forest"],
)
def test_hierarchy_operators_match_brute_force_traversal(spark, parents):
    expected_chains = []
    subtree_values = defaultdict(list)
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        next_parent = parents[path[-1]]
        chain_end = (
            "rooted" if next_parent is None else "broken",
            path[-1],
            len(path) - 1,
        )
        expected_chains.append(
            (node, "loop", None, None) if next_parent in path else (node, *chain_end)
        )
        for ancestor in path:
            subtree_values[ancestor].append(node * node)

    rows = [(node, parent, node * node) for node, parent in parents.items()]
    edges_df = spark.createDataFrame(rows, "node long, parent long, value long")
    assert_rows(trace_chains(edges_df), expected_chains)
    expected_totals = [
        (node, node * node, len(values), sum(values))
        for node, values in subtree_values.items()
    ]
    assert_rows(roll_up(edges_df), expected_totals)


def random_baskets(seed, large):
    rng = Random(seed)
    weights = [1 / (item + 1) for item in range(40)]
    small_baskets = [
        rng.choices(range(40), weights, k=rng.randrange(6)) for _ in range(150)
    ]
    return small_baskets + [rng.sample(range(60), 45) for _ in range(large)]


@pytest.mark.parametrize(
    ("contents", "limit", "leaders"),
    [
        pytest.param(random_baskets(1, large=0), 3, 20, id="leaders suffice"),
        pytest.param(random_baskets(2, large=0), 30, 9, id="no large basket"),
        pytest.param(random_baskets(3, large=2), 25, 9, id="few large baskets"),
        pytest.param(random_baskets(4, large=12), 60, 12, id="many large baskets"),
        pytest.param([list(range(50))] * 4, 20, 8, id="all pairs tie"),
        pytest.param(
            [[], [1], [1], [2], [2], [*range(3, 20)]], 5, 2, id="leaders never meet"
        ),
    ],
)
def test_top_pairs_match_brute_force_counts(spark, contents, limit, leaders):
    pair_counts = Counter(
        pair for items in contents[1:] for pair in combinations(sorted(set(items)), 2)
    )
    expected_pairs = sorted(pair_counts, key=lambda pair: (-pair_counts[pair], pair))[
        :limit
    ]

    rows = [
        (basket, item)
        for basket, items in enumerate(contents)
        for item in [*items, None]
    ]
    items_df = spark.createDataFrame(rows, "basket long, item int")
    included_baskets_df = spark.range(1, len(contents)).toDF("basket")
    actual_df = top_pairs(
        items_df, included_baskets_df, limit, leaders=leaders, small_basket=6
    )
    assert_rows(
        actual_df,
        [
            (*pair, pair_counts[pair], rank)
            for rank, pair in enumerate(expected_pairs, 1)
        ],
    )


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(3000).withColumn("value", F.nullif(F.col("id") % 3, F.lit(1)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_position(df, [F.desc("value"), F.asc("id")])
        assert len(numbered_df.inputFiles()) == 8
    expected_ids = [*range(2, 3000, 3), *range(0, 3000, 3), *range(1, 3000, 3)]
    assert_rows(numbered_df.select("position", "id"), list(enumerate(expected_ids, 1)))
