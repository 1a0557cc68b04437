"""Tests comparing the generic operators with brute-force implementations on small, skewed inputs."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from kerbstone.operators import dedup, joins, ranking, sequences, skew
from kerbstone.operators.components import EDGE_BATCH_SIZE, connected_components
from kerbstone.operators.cooccurrence import index_frequent_items, count_cooccurrences
from kerbstone.operators.counting import aggregate_by_each, most_frequent
from kerbstone.operators.neighbours import find_one_edit_pairs
from kerbstone.operators.pagerank import page_rank
from tests.support.compare import physical_plan, row_multiset
from tests.support.watching import executed_plans


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(autouse=True)
def spread_over_tasks(set_conf):
    """Stop small inputs from being coalesced into one partition, which hides cross-partition bugs."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "6")
    set_conf(skew.ROWS_PER_PART_SETTING, "20")


def test_deduplicate_keeps_min_id_row_and_preserves_its_nulls(spark):
    data = [(None, 3, "c"), (None, 2, None), (None, 2, None), ("k", 9, "x")]
    deduped_df = dedup.deduplicate_by_min_id(
        spark.createDataFrame(data, "k string, id int, v string"), ["k"], "id"
    )
    assert row_multiset(deduped_df) == Counter([(None, 2, None, 3), ("k", 9, "x", 1)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplicate_keeps_first_sorted_row_regardless_of_partitioning(
    spark, rng, partitions
):
    values = [None, "", "a", "B", "\uffee", "😀"]
    data = [
        (rng.randrange(20), rng.choice(values), rng.choice(values)) for _ in range(60)
    ]
    df = spark.createDataFrame(data, "k int, a string, b string").repartition(
        partitions
    )

    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    groups = [
        [row for row in data if row[0] == key] for key in {row[0] for row in data}
    ]
    expected = Counter(
        (*min(group, key=nulls_first_key), len(group)) for group in groups
    )
    assert row_multiset(dedup.deduplicate_by_sort_order(df, ["k"])) == expected


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = spark.createDataFrame([(None,), ("a",), ("b",)], "k string")
    right_df = spark.createDataFrame([(None,), (None,), ("a",)], "k string")
    assert row_multiset(joins.semi_join(left_df, right_df, ["k"])) == Counter(
        [(None,), ("a",)]
    )
    assert row_multiset(joins.anti_join(left_df, right_df, ["k"])) == Counter([("b",)])


@pytest.mark.parametrize(
    "size", [joins.MAX_BROADCAST_ROWS, joins.MAX_BROADCAST_ROWS + 1]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, size):
    lookup_df = spark.range(size).withColumn("doubled", F.col("id") * 2)
    joined_df = joins.left_join_lookup(spark.range(-1, 2), lookup_df, "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == (
        size <= joins.MAX_BROADCAST_ROWS
    )
    assert row_multiset(joined_df) == Counter([(-1, None), (0, 0), (1, 2)])


def test_null_keys_are_not_merged_across_grouping_sets(spark):
    df = spark.createDataFrame([(None, 1), (None, None), ("x", 1)], "a string, b int")
    counts_df = aggregate_by_each(
        df, {"by_a": ["a"], "by_b": ["b"]}, "by", F.count("*").alias("n")
    )
    assert set(row_multiset(counts_df, "by", "a", "b", "n")) == {
        ("by_a", None, None, 2),
        ("by_a", "x", None, 1),
        ("by_b", None, 1, 2),
        ("by_b", None, None, 1),
    }


def test_most_frequent_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    df = spark.createDataFrame(
        [(None, 9), ("9", 2), ("10", 2), ("1", 1)], "v string, n long"
    )
    assert df.select(most_frequent(F.col("v"), F.col("n"))).first()[0] == "10"


def test_running_totals_continue_across_range_partitions(spark, rng):
    data = [
        (f"k{number}", rng.choice([1, 1, 1, rng.randrange(50)]))
        for number in range(300)
    ]
    df = spark.createDataFrame(data, "k string, n long")
    sorted_rows = sorted(data, key=lambda row: (-row[1], row[0]))
    totals = accumulate(n for _, n in sorted_rows)
    expected = Counter(
        (*row, rank, next(totals)) for rank, row in enumerate(sorted_rows, 1)
    )
    assert (
        row_multiset(ranking.with_running_total(df, [F.desc("n"), "k"], "n", "total"))
        == expected
    )


def test_group_totals_spread_hot_key_across_partitions(spark):
    data = (
        [("hot", n) for n in range(600)]
        + [(f"k{n % 150}", n) for n in range(400)]
        + [(None, 0)]
    )
    df = spark.createDataFrame(data, "k string, n long")
    group_sizes = Counter(key for key, _ in data)
    totals_df = skew.with_group_totals(df, ["k"], "size", spread_by=["n"], min_size=3)
    rows = totals_df.withColumn("task", F.spark_partition_id()).collect()
    expected = Counter(
        (key, n, group_sizes[key]) for key, n in data if group_sizes[key] >= 3
    )
    assert Counter(row[:3] for row in rows) == expected
    assert max(Counter(row.task for row in rows if row.k == "hot").values()) < 300


def test_position_and_lag_continue_across_hot_key_partitions(spark, rng):
    data = [
        (rng.choice(["hot", f"k{n % 30}"]), rng.randrange(500), n) for n in range(400)
    ]
    df = spark.createDataFrame(data, "k string, at long, n long")
    expected = Counter()
    for key in {row[0] for row in data}:
        numbers = [n for k, _, n in sorted(data) if k == key]
        expected.update(
            zip(numbers, range(1, len(data)), [None, *numbers], strict=False)
        )
    lagged_df = sequences.with_position_and_lag(df, "k", ["at", "n"], ["n"])
    assert row_multiset(lagged_df, "n", "position", "previous.n") == expected


@pytest.mark.parametrize("moments", [1, 60])
def test_hot_key_is_split_by_row_count_despite_timestamp_skew(spark, moments, set_conf):
    set_conf(skew.ROWS_PER_PART_SETTING, "500")
    df = spark.range(6000).selectExpr(
        "'hot' AS k", f"id DIV {6000 // moments} AS at", "id AS n"
    )
    lagged_df = sequences.with_position_and_lag(df, "k", ["at", "n"], ["n"])
    rows = lagged_df.select(
        "n", "position", "previous.n", F.spark_partition_id()
    ).collect()
    expected = [(n, n + 1, n - 1 if n else None) for n in range(6000)]
    assert sorted(row[:3] for row in rows) == expected
    assert max(Counter(row[3] for row in rows).values()) <= 750


@pytest.mark.parametrize("partitions", [1, 64])
def test_item_indexes_are_contiguous_regardless_of_partitioning(
    spark, partitions, set_conf
):
    set_conf("spark.sql.shuffle.partitions", partitions)
    item_indexes = row_multiset(
        index_frequent_items(spark.range(100), "id", 1), "number"
    )
    assert item_indexes == Counter((index,) for index in range(100))


def test_long_string_is_not_shuffled_once_per_character(spark):
    texts_df = spark.createDataFrame([("abc" * 100,), ("x",)], "spelling string")
    with executed_plans(spark) as plans:
        find_one_edit_pairs(texts_df, "spelling")
    exchange_pattern = r"Exchange\nInput (.*)\nArguments: hashpartitioning\(_hash"
    shuffle_inputs = re.findall(exchange_pattern, "".join(plans))
    assert shuffle_inputs and not any(
        "spelling" in columns for columns in shuffle_inputs
    )


def test_run_gap_threshold_is_inclusive(spark):
    intervals = [("a", 1, 4), ("a", 6, 6), ("a", 9, 9), ("b", 7, 7)]
    df = spark.createDataFrame(intervals, "k string, first int, last int")
    runs_df = sequences.with_run_start(df, ["k"], "first", "last", gap=2)
    assert dict(runs_df.select("first", "run_start").collect()) == {
        1: 1,
        6: 1,
        9: 9,
        7: 7,
    }


def test_cooccurrence_counts_across_multiple_bitmasks(spark, rng):
    memberships = {(rng.randrange(40), f"i{rng.randrange(600)}") for _ in range(3000)}
    memberships |= {(group, "everywhere") for group in range(40)}
    groups_by_item = defaultdict(set)
    for group, item in memberships:
        groups_by_item[item].add(group)
    expected = Counter(
        (a, b, shared_count, len(groups_by_item[a]), len(groups_by_item[b]))
        for a, b in combinations(sorted(groups_by_item), 2)
        if (shared_count := len(groups_by_item[a] & groups_by_item[b])) >= 3
    )
    df = spark.createDataFrame(sorted(memberships), "g long, item string")
    assert (
        row_multiset(count_cooccurrences(df, ["g"], "item", min_shared=3)) == expected
    )


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def get_connected_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [c for c in components if c not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return {frozenset(component) for component in components}


def test_every_one_edit_pair_is_found_exactly_once(spark, rng):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a😀 ", repeat=length)
    ]
    items = [(block, text) for block in "xy" for text in rng.sample(texts, 50)]
    df = spark.createDataFrame(items, "block string, text string")
    expected = [
        (a, b)
        for a, b in combinations(sorted(items), 2)
        if a[0] == b[0] and one_edit_apart(a[1], b[1])
    ]

    def collect_pairs(spanning):
        rows = find_one_edit_pairs(df, "text", ["block"], spanning).collect()
        return [((a.block, a.text), (b.block, b.text)) for a, b in rows]

    assert sorted(collect_pairs(spanning=False)) == expected
    assert get_connected_components(
        collect_pairs(spanning=True)
    ) == get_connected_components(expected)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(n, n + 1) for n in range(2000)], id="chain"),
        pytest.param([(0, n) for n in range(500)] + [(900, 901)] * 2, id="star"),
        pytest.param([(n * n % 701, n * 31 % 701) for n in range(330)], id="scattered"),
    ],
)
@pytest.mark.parametrize("edges_at_once", [40, EDGE_BATCH_SIZE])
def test_connected_components(spark, set_conf, edges, edges_at_once):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    edges_df = spark.createDataFrame(edges, "a int, b int")
    nodes_by_label = defaultdict(list)
    for node, label in connected_components(edges_df, edges_at_once).collect():
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, get_connected_components(edges))
    )


def test_page_rank_with_hub_and_dangling_nodes(spark, rng):
    weights = Counter(
        (rng.choice([0, rng.randrange(30)]), rng.randrange(60)) for _ in range(200)
    )
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranked_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight long"), 6
    )
    assert dict(ranked_df.select("node", "score").collect()) == pytest.approx(
        scores, rel=1e-9
    )
