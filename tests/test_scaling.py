"""Tests for skew-resistant operators, forcing code paths normally reached only at scale."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from ordertide.functions.clock import utc
from ordertide.operators.baskets import frequent_sets
from ordertide.operators.components import find_component_roots
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.enrichment import match_orders
from ordertide.operators.joins import join_dimension, apply_bloom_filter, tiled_join
from ordertide.operators.orders import assemble_orders
from ordertide.operators.ranking import (
    number_rows,
    get_top_n_per_group,
    with_previous_row,
    with_running_totals,
)
from ordertide.sources import folders
from ordertide.sources.messages import MessageFolder
from ordertide.sources.scratch import (
    IterationCheckpointer,
    cached,
    keeps_only_result,
    materialize,
    create_scratch_folder,
)
from ordertide.streaming.runner import await_all, for_each_batch
from tests.checking import check
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

ORDER_COUNT = 60_000


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and lower the AQE size thresholds to a few kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def orders(spark):
    """Return skewed orders in which customer 0 accounts for a third of the rows."""
    customer_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    return spark.range(ORDER_COUNT, numPartitions=8).withColumn(
        "customer_id", customer_id
    )


@pytest.fixture
def profiles(spark):
    fields = (
        "string(id) customer_id",
        "'Name' company_name",
        "'Food' specialized_industries",
    )
    return build_customer_profiles(spark.range(1000).selectExpr(*fields))


def assert_no_skew(joined) -> None:
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ORDER_COUNT
    assert max(partition_sizes) < ORDER_COUNT / 6


def test_join_splits_hot_key_when_broadcast_is_disabled(as_if_large, orders, profiles):
    with cached(match_orders(orders, profiles)) as matched:
        assert_no_skew(matched)


@pytest.mark.parametrize("where", ["in the stream", "in the batch"])
def test_streaming_join_splits_hot_key(
    spark, as_if_large, settings, orders, profiles, tmp_path, where
):
    # Simulate a stateful stream, where Spark never applies AQE to the streaming plan itself.
    settings({"spark.sql.adaptive.streaming.stateless.enabled": "false"})
    source = MessageFolder(str(tmp_path / "inbox"))
    source.add(
        orders.select(
            orders.id.alias("message_id"),
            F.lit(utc("2024-05-31")).alias("received_at"),
            orders.customer_id.cast("binary").alias("payload"),
        )
    )
    stream = source.stream(spark).withColumn(
        "customer_id", F.col("payload").cast("string")
    )
    if where == "in the stream":
        stream = join_dimension(
            stream, profiles, ["customer_id"], "message_id", broadcast_bytes=0
        )

    def process_batch(batch):
        joined = (
            batch.rows
            if where == "in the stream"
            else match_orders(batch.rows, profiles)
        )
        with cached(joined):
            assert_no_skew(joined)

    await_all(for_each_batch(stream, process_batch, str(tmp_path / "checkpoint"), None))


def test_bloom_filter_prunes_stored_keys_before_shuffle(as_if_large, orders):
    stored = orders.select("id")
    incoming = orders.select("id").filter("id % 100 = 0")
    candidates = apply_bloom_filter(stored, incoming)
    assert set(collect_tuples(incoming)) <= set(collect_tuples(candidates))
    assert candidates.count() <= 1.01 * incoming.count()
    assert "Exchange" not in get_physical_plan(candidates).split("Broadcast")[0]


def test_top_n_per_group_applies_limit_before_shuffle(orders):
    plan = get_physical_plan(get_top_n_per_group(orders, "customer_id", ["id"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_ordered_computations_across_many_partitions(spark, as_if_large):
    weights = random.Random(0).choices(range(10), k=300)
    rows = [
        ("hot" if n < 290 else f"rare{n}", n, weight)
        for n, weight in enumerate(weights)
    ]
    shuffled = create_df(spark, rows, "name string, n int, weight int").repartition(7)

    totals = with_running_totals(shuffled, ["name"], ["n"], ["weight"])
    prefix_sums = list(accumulate(weights[:290], initial=0))
    expected = [
        (n, prefix_sums[n], prefix_sums[-1]) if n < 290 else (n, 0, w)
        for _, n, w in rows
    ]
    assert_same_rows(totals.select("n", "weight_before", "weight_overall"), expected)
    assert totals.filter(
        "weight_before + weight + weight_after != weight_overall"
    ).isEmpty()

    numbered, row_count = number_rows(shuffled, [F.desc("n")], "place")
    assert row_count == 300
    assert_same_rows(numbered.select("n", "place"), [(n, 299 - n) for n in range(300)])

    lagged = with_previous_row(shuffled.select("name", "n"))
    pairs = lagged.select("n", F.col("previous.n").alias("m"))
    assert_same_rows(pairs, [(n, n - 1) for n in range(1, 300)])


@pytest.mark.parametrize(
    "name", ["unusual_orders_for_customer", "suspected_double_orders"]
)
def test_partitioned_queries_are_correct_with_aqe_and_ansi_disabled(
    spark, odd_dir, settings, name
):
    settings({"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"})
    check(spark, name, odd_dir)


def test_tiled_join_emits_each_hot_key_pair_once(spark):
    rows = [("large", n, 30, 30) for n in range(30)] + [
        ("small", n, 2, 2) for n in (30, 31)
    ]
    left, right = (
        create_df(
            spark, rows, f"key string, {side}_id int, left_rows int, right_rows int"
        )
        for side in ("left", "right")
    )
    pairs = tiled_join(left, right, "key", F.expr("left_id < right_id"), tile_rows=7)
    assert_same_rows(
        pairs.select("left_id", "right_id"), [*combinations(range(30), 2), (30, 31)]
    )


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    iterations = []
    original_advance = IterationCheckpointer.advance
    monkeypatch.setattr(
        IterationCheckpointer,
        "advance",
        lambda *args: iterations.append(1) or original_advance(*args),
    )
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(2001, 2000)]
    roots = dict(
        collect_tuples(
            find_component_roots(create_df(spark, edges, "node int, parent int"))
        )
    )
    assert roots == {**dict.fromkeys(range(1, 1000), 0), 2001: 2000}
    assert len(iterations) < 15


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists the scratch folders created since the test started."""
    root = create_scratch_folder(spark, "marker").path.rpartition("/")[0]
    existing_folders = set(folders.list_folder(spark, root))
    return lambda: set(folders.list_folder(spark, root)) - existing_folders


def test_frequent_sets_cleans_up_intermediate_results(spark, new_scratch):
    lines_expr = "array(named_struct('product_id', 'a'), named_struct('product_id', 'b')) order_lines"
    itemsets = frequent_sets(
        spark.range(6).selectExpr("string(id) order_id", lines_expr), max_size=2
    )
    assert len(new_scratch()) == 1
    assert [(row.product_ids, row.order_count) for row in itemsets.collect()] == [
        (["a", "b"], 6)
    ]


def test_failed_operator_cleans_up_scratch_and_preserves_input(spark, new_scratch):
    @keeps_only_result
    def materialize_and_fail(df):
        keeps_only_result(materialize)(df)
        raise ValueError

    input_df = materialize(spark.range(3))
    with pytest.raises(ValueError):
        materialize_and_fail(input_df)
    assert len(new_scratch()) == 1 and input_df.count() == 3


def test_deduplicates_order_lines_without_extra_shuffle(spark):
    headers = spark.range(2).selectExpr(
        "string(id) order_id", "'c' customer_id", "timestamp(null) timestamp"
    )
    lines = spark.range(1000).selectExpr(
        "string(id div 1000) order_id",
        "int(id % 2) line_no",
        "'p' product_id",
        "3 volume",
    )
    prices = create_df(spark, [("p", 2.0)], "product_id string, price double")
    assembled = assemble_orders(headers, lines, prices)
    shuffles = [
        node
        for node in get_physical_plan(assembled).splitlines()
        if "hashpartitioning" in node
    ]
    assert not any("line_no" in node for node in shuffles)
    sizes = assembled.select("order_id", F.size("order_lines"), "amount")
    assert_same_rows(sizes, [("0", 2, 12.0), ("1", 0, 0.0)])
