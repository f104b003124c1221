"""Compare the generic operators with brute-force implementations on data in many partitions."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.operators.bounded import (
    collect_at_most,
    join_lookup,
    split_by_bloom_filter,
)
from ridelake.operators.graphs import connected_components, page_rank
from ridelake.operators.keyed import top_row_per_key, diff_tables
from ridelake.operators.ordered import (
    WindowFrame,
    window_max,
    window_min,
    window_sum,
    with_window_aggregates,
    with_previous_row,
    with_row_numbers,
)
from ridelake.operators.quantiles import exact_median
from tests.support.brute_force import exact_page_rank
from tests.support.compare import assert_same_rows, make_dataframe, explain_plan, rows
from tests.support.traffic import count_shuffled_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    """Return skewed rows: about half share a hot key, a quarter have a null key, and some values are null."""
    rng, num_rows = random.Random(1), 2_000
    return make_dataframe(
        spark,
        key=[rng.choice([7, 7, None, rng.randrange(60)]) for _ in range(num_rows)],
        place=[None, *rng.sample(range(10**6), num_rows - 1)],
        value=[rng.choice([None, *range(-3, 400, 7)]) for _ in range(num_rows)],
    )


@pytest.mark.parametrize("over", WindowFrame)
@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "no_key"])
def test_window_aggregates_match_native_window_functions(skewed, keys, over):
    value = F.col("value")
    aggregates = {
        "most": window_max(value, over),
        "least": window_min(value, over),
        "sum": window_sum(value, over),
    }
    window = Window.partitionBy(*keys).orderBy("place").rowsBetween(*over.value)
    expected = {
        "most": F.max(value).over(window),
        "least": F.min(value).over(window),
        "sum": F.zeroifnull(F.sum(value).over(window)),
    }
    assert_same_rows(
        with_window_aggregates(skewed, keys, ["place"], **aggregates),
        skewed.withColumns(expected),
    )


def test_previous_row_matches_lag(skewed):
    result_df = with_previous_row(skewed, ["key"], ["place"], ["value"])
    lag = F.lag("value").over(Window.partitionBy("key").orderBy("place")).alias("value")
    assert_same_rows(
        result_df.select("place", "previous.value"), skewed.select("place", lag)
    )


def test_hot_key_is_spread_across_partitions(skewed):
    result_df = with_window_aggregates(
        skewed, ["key"], ["place"], sum=window_sum(F.col("value"))
    )
    result_rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in result_rows if row.key == 7}) >= 3
    assert max(Counter(row.task for row in result_rows).values()) < len(result_rows) / 5


def test_window_aggregates_shuffle_rows_once(spark, skewed, tmp_path):
    def run_aggregation() -> None:
        with_window_aggregates(
            skewed, ["key"], ["place"], sum=window_sum(F.col("value"))
        ).collect()

    assert (
        2_000
        <= count_shuffled_rows(spark, tmp_path / "events", run_aggregation)
        < 2_300
    )


def test_window_aggregates_with_small_block_size(skewed, monkeypatch):
    monkeypatch.setattr("ridelake.operators.ordered._BLOCK_ROWS", 15)
    result_df = with_window_aggregates(
        skewed, ["key"], ["place"], sum=window_sum(F.col("value"), WindowFrame.ALL)
    )
    expected = F.zeroifnull(F.sum("value").over(Window.partitionBy("key")))
    assert_same_rows(result_df, skewed.withColumn("sum", expected))


def test_row_numbers_follow_physical_row_order(spark):
    input_df = spark.range(0, 1_000, 1, 7).selectExpr(
        "id", "int(least(id % 9, id div 300)) AS key"
    )
    expected = F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    assert_same_rows(
        with_row_numbers(input_df, "key", 4, "number"),
        input_df.withColumn("number", expected),
    )


def test_exact_median(skewed):
    values_by_key = {}
    for key, _, value in rows(skewed):
        values_by_key.setdefault(key, []).extend([] if value is None else [value])
    medians_df = exact_median(
        skewed.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median(values) if values else None
        for key, values in values_by_key.items()
    }


def test_top_row_per_key_treats_null_keys_as_equal(spark):
    input_df = make_dataframe(
        spark, key=[1, 1, None, None], rank=[1, 2, 4, 3], note=["a", None, "c", "d"]
    )
    result_df = top_row_per_key(
        input_df, ["key"], F.col("rank"), F.count("*").alias("rows")
    )
    assert rows(result_df) == [(None, 4, "c", 2), (1, 2, None, 2)]


def test_diff_tables_distinguishes_null_values_from_missing_rows(spark):
    old_df = make_dataframe(spark, id=[1, 2, 3, 4], name=["a", None, None, "d"])
    new_df = make_dataframe(spark, id=[1, 2, 4, 5], name=["a", None, None, None])
    changes_df = diff_tables(old_df, new_df, "id", ["name"]).select("id", "change_type")
    assert rows(changes_df) == [(3, "delete"), (4, "update"), (5, "insert")]


def test_join_lookup_shuffles_large_table_and_matches_left_join(
    spark, skewed, nothing_is_small
):
    lookup_df = make_dataframe(
        spark, key=[7, 7, 8, 999], label=["hot", "twice", "rare", "unused"]
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], table_rows=4)
    assert "Broadcast" not in explain_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_collect_at_most_raises_above_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


def find_connected_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_on_long_chains_stars_and_random_graph(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1_000, 1_150), 150)
    edges = [
        *((n, n + 1) for n in range(-100, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_500, n) for n in range(2_000, 2_200)),
        *(
            (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300))
            for _ in range(200)
        ),
        *[(2**40, 2**40), (5_000, 5_001), (5_001, 5_000)],
    ]
    a, b = zip(*edges)
    assert rows(
        connected_components(make_dataframe(spark, a=a, b=b))
    ) == find_connected_components(edges)


def test_connected_components_without_broadcast_joins(spark, nothing_is_small):
    edges = [(5, 9), (9, 2), (2, 7), (7, 1), (20, 21)]
    a, b = zip(*edges)
    assert rows(
        connected_components(make_dataframe(spark, a=a, b=b))
    ) == find_connected_components(edges)


@pytest.mark.parametrize("joins", ["many_tasks", "nothing_is_small"])
def test_page_rank_with_dangling_node_self_loop_and_unreachable_node(
    spark, request, joins
):
    request.getfixturevalue(joins)
    weights = Counter(
        {(1, 2): 5, (1, 3): 1, (2, 1): 2, (2, 2): 1, (2, 4): 3, (3, 1): 1, (9, 1): 1}
    )
    origins, targets = zip(*weights)
    edges_df = make_dataframe(
        spark, origin=origins, target=targets, weight=list(weights.values())
    )
    scores = dict(rows(page_rank(edges_df)))
    assert scores == pytest.approx(exact_page_rank(weights), rel=5e-4)


@pytest.mark.parametrize(
    "links",
    [
        [(1, 1)],
        [(n, (n + 1) % 5) for n in range(5)],
        [*((n, n + 1) for n in range(12)), (12, 9), *((n, 0) for n in range(100, 400))],
    ],
    ids=["one_node", "ring", "hub_before_a_chain"],
)
def test_page_rank_converges_when_acceleration_has_little_effect(spark, links):
    origins, targets = zip(*links)
    edges_df = make_dataframe(
        spark, origin=origins, target=targets, weight=[1] * len(links)
    )
    assert dict(rows(page_rank(edges_df))) == pytest.approx(
        exact_page_rank(Counter(links)), rel=5e-4
    )


def test_bloom_filter_split_has_no_false_negatives_and_few_false_positives(spark):
    input_df = spark.range(100_000).selectExpr("nullif(id, 7) AS key")
    keys_df = spark.range(1_000).selectExpr("int(nullif(id, 7)) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(input_df, keys_df, ["key"])
    assert 1_000 <= candidates_df.count() == 100_000 - unmatched_df.count() <= 1_010
    assert unmatched_df.filter("key IS NULL OR key < 1000").isEmpty()
