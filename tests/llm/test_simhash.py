"""Test that anchor-point SimHash grouping exactly matches an all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, count_if, lit, regexp_extract_all, translate

from tableferry.llm import queries, simhash, tiles
from tableferry.llm.simhash import SimHashConfig, drop_near_copies, simhash_groups
from tableferry.scratch import ScratchDir
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_prose,
    component_min_ids,
)
from tests.support import (
    collect_row_counts,
    make_row_counts,
    make_df,
    get_physical_plan,
    settings,
)

SHINGLE_HASHES = """
transform(
    if(size(words) = 0, array(), sequence(1, greatest(size(words) - 2, 1))),
    first -> xxhash64(array_join(slice(words, first, 3), ' ')))
"""


def compute_reference_groups(df, max_distance: int = 3) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and group, using Spark to tokenize and hash."""
    lowercased = translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    words = regexp_extract_all(
        coalesce(lowercased, lit("")), lit(r"[^\x20\x09-\x0D]+"), 0
    )
    hashed_df = (
        df.withColumn("words", words)
        .repartition(2)
        .selectExpr("doc_id", SHINGLE_HASHES)
    )
    ids, fingerprints = [], []
    for doc_id, hashes in hashed_df.collect():
        hashes = np.array(hashes, np.int64)
        bits = [2 * int((hashes >> bit & 1).sum()) > len(hashes) for bit in range(64)]
        ids.append(doc_id)
        fingerprints.append(sum(is_set << bit for bit, is_set in enumerate(bits)))
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return list(zip(ids, fingerprints, component_min_ids(ids, adjacency)))


def make_near_duplicate(text: str, seed: int) -> str:
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    expected = compute_reference_groups(
        queries.read_table(spark, corpus_dir, "documents")
    )

    actual = collect_row_counts(queries.simhash_near_duplicates(spark, corpus_dir))

    assert actual == make_row_counts(
        *((doc_id, f"{value:016x}", group) for doc_id, value, group in expected)
    )
    assert len(expected) > len({group for *_, group in expected})


@pytest.mark.parametrize("max_distance", [3, 6])
def test_groups_match_brute_force_for_edge_cases_and_skewed_anchors(
    spark, max_distance
):
    near_duplicates = [
        (n, make_near_duplicate(make_prose(n % 2, 300), n)) for n in range(150)
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + near_duplicates
        + [(n, make_prose(3).upper()) for n in range(200, 280)]
    )
    df = make_documents_df(spark, rows, "row", "node", "fingerprint", "component_id")

    actual = simhash_groups(
        df, SimHashConfig(max_distance=max_distance, tile_rows=4)
    ).collect()

    unsigned = ((doc_id, value % 2**64, group) for doc_id, value, group in actual)
    assert make_row_counts(*unsigned) == make_row_counts(
        *compute_reference_groups(df, max_distance)
    )
    assert len({value for _, value, _ in actual}) > 2 * len(
        {group for *_, group in actual}
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4, 7])
def test_pairs_within_max_distance_are_colocated_at_a_home_anchor(spark, max_distance):
    rng, pairs = random.Random(max_distance), []
    for _ in range(500):
        value = rng.getrandbits(64)
        flipped = value ^ sum(1 << bit for bit in rng.sample(range(64), max_distance))
        pairs.append(np.array([value, flipped], np.uint64).view(np.int64).tolist())
    nodes = make_df(spark, "node long", *((value,) for pair in pairs for value in pair))

    home_cells, assigned_cells = {}, {}
    for node, cell, is_home in simhash._replicate_to_anchors(
        nodes, max_distance
    ).collect():
        assigned_cells.setdefault(node, set()).add(cell)
        home_cells.setdefault(node, set()).update([cell] * is_home)

    assert all(home_cells[left] & assigned_cells[right] for left, right in pairs)


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    members = spark.range(600).selectExpr(
        "7L AS cell", "id AS node", "id < 200 AS resident"
    )

    with ScratchDir(spark) as scratch:
        tiled_df = tiles._assign_tiles(members, 20, scratch)
        sizes = (
            tiled_df.groupBy("tile")
            .agg(count_if("hosts"), count_if("visits"))
            .collect()
        )

    assert sum(n_build * n_probe for _, n_build, n_probe in sizes) == 200 * 600
    assert max(n_build + n_probe for _, n_build, n_probe in sizes) < 150


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (3, make_prose(10).upper()), (4, make_prose(10))]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_copies(
            make_documents_df(spark, rows, "row", "first")
        )
        plan = get_physical_plan(deduplicated_df)

    expected = [
        *EDGE_CASE_DOCUMENTS[2:8],
        (-8, make_prose(9)),
        (3, make_prose(10).upper()),
    ]
    assert collect_row_counts(deduplicated_df) == make_row_counts(
        *((*row, "theirs", "theirs") for row in expected)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*_[0-9a-f]{32}", plan)) == 2


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_documents_df(spark, [])).isEmpty()
