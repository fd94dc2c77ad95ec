"""Tests comparing the generic operators with brute-force results on random, skewed data."""

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftledger.analytics.managers import compute_spans_of_control
from shiftledger.operators import joins
from shiftledger.operators.changes import diff_by_key, diff_rows
from shiftledger.operators.dedup import (
    distinct_rows,
    fingerprint_rows,
    get_distinct_new_rows,
    filter_new_rows,
)
from shiftledger.operators.graphs import (
    find_roots,
    connected_components,
    shortest_paths,
    strongly_connected_components,
)
from shiftledger.operators.ordering import number_rows, with_previous_value
from shiftledger.operators.similarity import find_frequent_pairs, fuzzy_match_names
from tests.support import get_formatted_plan, collect_sorted_rows


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def table(spark):
    return lambda names, rows: spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names.split())
    )


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks even in a small shuffle."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_comparison_is_null_safe(table):
    batch_df = table("seq value", [(1, None), (2, ""), (3, "null"), (4, ""), (5, None)])
    existing_df = table("seq value", [(9, None), (0, "null")])
    assert collect_sorted_rows(distinct_rows(batch_df)) == [
        (1, None),
        (2, ""),
        (3, "null"),
    ]
    assert collect_sorted_rows(filter_new_rows(batch_df, existing_df)) == [
        (2, ""),
        (4, ""),
    ]
    assert collect_sorted_rows(get_distinct_new_rows(batch_df, existing_df)) == [
        (2, "")
    ]
    assert collect_sorted_rows(
        get_distinct_new_rows(batch_df, existing_df, overtaking=True)
    ) == [(1, None), (2, "")]


def test_deduplication_supports_map_columns(spark):
    df = spark.range(3).selectExpr(
        "id as seq", "map('k', id % 2) as tags", "array(map(1, 2)) as nested"
    )
    assert collect_sorted_rows(fingerprint_rows(df)) == [
        (0, '{"tags":{"k":0},"nested":[{"1":2}]}', 2),
        (1, '{"tags":{"k":1},"nested":[{"1":2}]}', 1),
    ]
    assert collect_sorted_rows(distinct_rows(df), "seq", "tags.k") == [(0, 0), (1, 1)]


def test_diff_detects_changes_between_snapshots(table):
    old_df = table("key value", [(None, "a"), (1, None), (2, "b")])
    new_df = table("key value", [(None, "c"), (1, None), (3, "b")])
    assert collect_sorted_rows(diff_by_key(old_df, new_df, ["key"])) == [
        (None, "c", "updated"),
        (3, "b", "inserted"),
    ]
    assert collect_sorted_rows(diff_rows(old_df, new_df)) == [
        (None, "a", "removed"),
        (None, "c", "added"),
        (2, "b", "removed"),
        (3, "b", "added"),
    ]


@pytest.mark.parametrize("size", [2, joins.BROADCAST_CODES + 1])
def test_key_set_is_broadcast_only_within_threshold(spark, table, size):
    df = table("key", [(None,), ("null",), ("",), ("a",), ("a",)])
    batch_df = table("key", [(None,), ("a",)])
    key_set = joins.KeySet(batch_df.select(joins.hash_keys(batch_df, ["key"])), size)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert ("Broadcast" in get_formatted_plan(key_set.keep(df, ["key"]))) == (
            size <= joins.BROADCAST_CODES
        )
        assert collect_sorted_rows(key_set.keep(df, ["key"])) == [
            (None,),
            ("a",),
            ("a",),
            ("null",),
        ]
        assert collect_sorted_rows(key_set.drop(df, ["key"])) == [("",)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_as_of_lookup_finds_nearest_dates(table, chance):
    def random_key_dates(count):
        return {
            (chance.randrange(3), date(2025, 1, 1) + timedelta(chance.randrange(40)))
            for _ in range(count)
        }

    query_rows = random_key_dates(50)
    lookup_rows = random_key_dates(12)
    result_df = joins.lookup_as_of(
        table("key day", query_rows), table("key day", lookup_rows), "key", "day"
    )
    assert collect_sorted_rows(result_df, "key", "day", "before.day", "after.day") == [
        (
            key,
            day,
            max(
                (
                    lookup_day
                    for lookup_key, lookup_day in lookup_rows
                    if lookup_key == key and lookup_day <= day
                ),
                default=None,
            ),
            min(
                (
                    lookup_day
                    for lookup_key, lookup_day in lookup_rows
                    if lookup_key == key and lookup_day >= day
                ),
                default=None,
            ),
        )
        for key, day in sorted(query_rows)
    ]


def test_rows_are_numbered_across_partitions(table, chance, many_tasks):
    rows = [
        (chance.choice([None, "a", "hot", "hot", "hot"]), value)
        for value in chance.sample(range(9999), 900)
    ]
    counters = defaultdict(lambda: itertools.count(1))
    expected = [
        (value, next(counters[key]))
        for key, value in sorted(rows, key=lambda row: -row[1])
    ]
    numbered_df = number_rows(
        table("key value", rows), [F.desc("value")], "place", within=["key"]
    )
    assert collect_sorted_rows(numbered_df, "value", "place") == sorted(expected)


def test_previous_values_are_forward_filled_across_partitions(
    table, chance, many_tasks
):
    rows = [
        (chance.choice("abbbbbbc"), seq, seq if chance.random() < 0.01 else None)
        for seq in range(900)
    ]
    expected, last_value_by_key = [], {}
    for key, seq, value in rows:
        expected.append((seq, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    result_df = with_previous_value(
        table("key seq value", rows), ["key"], ["seq"], "value"
    )
    assert collect_sorted_rows(result_df, "seq", "previous") == expected


def compute_shortest_distances(edges):
    """Return the shortest path length for each reachable pair of nodes, using breadth-first search."""
    distances, frontier, depth = {}, set(edges), 1
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        extended = {
            (start, end)
            for start, via in frontier
            for source, end in edges
            if source == via and start != end
        }
        frontier, depth = extended - distances.keys(), depth + 1
    return distances


@pytest.fixture
def edges(chance):
    """Return the edges of a sparse random graph, a long cycle and a chain of two-node cycles."""
    random_edges = {(chance.randrange(40), chance.randrange(40)) for _ in range(55)}
    cycle = {(100 + node, 100 + (node + 1) % 30) for node in range(30)}
    chain = {(node, node + 1) for node in range(200, 216)} | {
        (node + 1, node) for node in range(200, 216, 2)
    }
    return {
        (source, target)
        for source, target in random_edges | cycle | chain
        if source != target
    }


def test_shortest_paths(table, edges):
    expected = sorted(
        (*pair, distance)
        for pair, distance in compute_shortest_distances(edges).items()
    )
    assert (
        collect_sorted_rows(shortest_paths(table("source target", edges))) == expected
    )


def test_connected_components(table, edges):
    component_ids = {}
    for node, reachable_node in compute_shortest_distances(
        edges | {(target, source) for source, target in edges}
    ):
        component_ids[node] = min(component_ids.get(node, node), reachable_node)
    expected = sorted(pair for pair in component_ids.items() if pair[0] != pair[1])
    assert (
        collect_sorted_rows(connected_components(table("source target", edges)))
        == expected
    )


def test_spans_of_control_handle_trees_cycles_and_multiple_managers(table, edges):
    edges |= {(node, node // 2) for node in range(300, 700)} | {
        (1000 + node, 1001 + node) for node in range(9)
    }
    depths_by_manager = defaultdict(list)
    for (_, manager), depth in compute_shortest_distances(edges).items():
        depths_by_manager[str(manager)].append(depth)
    paths_df = table(
        "employee_id lm_path",
        [(str(employee), f"top/{manager}") for employee, manager in edges],
    )
    expected = sorted(
        (manager, depths.count(1), len(depths), max(depths))
        for manager, depths in depths_by_manager.items()
    )
    assert collect_sorted_rows(compute_spans_of_control(paths_df)) == expected


def test_spans_of_control_avoid_transitive_closure_on_deep_hierarchy(spark):
    """The transitive closure of this hierarchy would have 200 million rows."""
    chain_df = spark.range(20_000).selectExpr(
        "string(id) as employee_id", "string(id + 1) as lm_path"
    )
    assert collect_sorted_rows(compute_spans_of_control(chain_df)) == sorted(
        (str(level), 1, level, level) for level in range(1, 20_001)
    )


def test_strongly_connected_components(table, edges):
    distances = compute_shortest_distances(edges)
    actual = collect_sorted_rows(
        strongly_connected_components(table("source target", edges)),
        "source",
        "target",
        "component",
    )
    assert [row[:2] for row in actual] == sorted(
        edge for edge in edges if edge[::-1] in distances
    )
    for (left, _, left_component), (
        right,
        _,
        right_component,
    ) in itertools.combinations(actual, 2):
        assert (left_component == right_component) == (
            left == right or {(left, right), (right, left)} <= distances.keys()
        )


def test_find_roots_handles_deep_chains_and_detects_cycles(table):
    chain = {node: node - 1 for node in range(1, 70)}
    cycles = {100: 101, 101: 100, 102: 100, 103: 103}
    edges_df = table(
        "node parent trail",
        [(node, parent, 1) for node, parent in (chain | cycles).items()],
    )
    roots_df = find_roots(
        edges_df, lambda ancestor_length, node_length: ancestor_length + node_length
    )
    assert collect_sorted_rows(roots_df) == [(node, 0, node) for node in chain] + [
        (node, None, None) for node in cycles
    ]


def edit_distance(left, right):
    costs = range(len(right) + 1)
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [1, 500])
def test_fuzzy_match_finds_all_matches_for_any_name_length(table, chance, crowd):
    def add_typos(name):
        for _ in range(chance.randrange(4)):
            pos = chance.randrange(len(name) + 1)
            name = (
                name[:pos]
                + chance.choice(["", *"abé🦊"])
                + name[pos + chance.randrange(2) :]
            )
        return name or "a"

    known_names = sorted(
        {"".join(chance.choices("abé🦊", k=chance.randrange(1, 20))) for _ in range(90)}
    )
    known_names += [f"agency worker {number}" for number in range(100, 400, 17)]
    query_names = {add_typos(name) for name in known_names * 4}
    input_dfs = [
        table("block name", [(1, name) for name in names])
        for names in (query_names, known_names)
    ]
    matches_df = fuzzy_match_names(*input_dfs, "block", crowd)
    pairs = [
        (left, right, edit_distance(left, right))
        for left in query_names
        for right in known_names
    ]
    assert collect_sorted_rows(matches_df, "name", "known_name", "distance") == sorted(
        pair for pair in pairs if pair[2] <= 2
    )


def test_find_frequent_pairs(table, chance):
    rows = [
        (chance.randrange(25), chance.randrange(14), chance.choice("aaabcd"))
        for _ in range(420)
    ]
    days_by_pair = defaultdict(set)
    for (left_id, *left_key), (right_id, *right_key) in itertools.product(rows, rows):
        if left_id < right_id and left_key == right_key:
            days_by_pair[left_id, right_id].add(left_key[0])
    expected = sorted(
        (*pair, len(days), min(days), max(days))
        for pair, days in days_by_pair.items()
        if len(days) >= 5
    )
    assert expected
    assert (
        collect_sorted_rows(
            find_frequent_pairs(
                table("who day trait", rows), "who", "day", ["trait"], 5
            )
        )
        == expected
    )


def test_large_group_below_min_days_is_pruned_before_pairing(spark):
    """Generating every pair in this group would produce billions of rows."""
    df = spark.range(50_000).selectExpr(
        "id as who", "explode(sequence(1, if(id < 2, 5, 4))) as day", "'a' as trait"
    )
    assert collect_sorted_rows(find_frequent_pairs(df, "who", "day", ["trait"], 5)) == [
        (0, 1, 5, 1, 5)
    ]
