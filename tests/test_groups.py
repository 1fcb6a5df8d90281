"""Tests for group operators on skewed keys and long chains, checked against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, md5, when

from tableferry.operators.components import connected_components
from tableferry.operators.groups import join_lookup, with_group_totals
from tests.support import (
    collect_row_counts,
    make_row_counts,
    make_df,
    get_physical_plan,
    settings,
)

RNG = random.Random(3)

GRAPHS = {
    "empty": [],
    "loops_and_repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "chain": list(pairwise(RNG.sample(range(600), 600))),
    "hub": [(0, node) for node in range(1, 600)] + [(700, 701)],
    "sparse": [(RNG.randrange(900), RNG.randrange(900)) for _ in range(500)],
}


def compute_reference_components(edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_reference_with_small_arrow_batches(spark, name):
    edges = [(str(a), str(b)) for a, b in GRAPHS[name]]
    edges_df = make_df(spark, "a string, b string", *edges)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        labels = connected_components(edges_df).collect()

    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    expected = compute_reference_components(edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_group_totals_aggregate_across_salt_buckets(spark):
    df = spark.range(3000).withColumn("group", least(col("id"), lit(2)))
    aggregations = {"size": (F.sum, lit(1)), "last": (F.max, col("id"))}

    result_df = with_group_totals(df, ["group"], "id", aggregations)

    expected = [(0, 1, 0), (1, 1, 1), *[(2, 2998, 2999)] * 2998]
    assert collect_row_counts(result_df, "group", "size", "last") == make_row_counts(
        *expected
    )


def test_lookup_join_splits_skewed_partition(spark):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(20_000, numPartitions=8).select(
        join_key.alias("key"), md5(F.hex("id"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }

    with settings(spark, skew_join_conf):
        plan = get_physical_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"], "left")
        )

    assert "skew=true" in plan
