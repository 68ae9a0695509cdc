import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from contrail.llm import queries, simhash
from contrail.llm.components import connected_components, salted_left_join
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    tokenize_lowercase,
    generate_text,
    read_texts,
)
from tests.support import session_settings


def reference_fingerprint(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance: int) -> list:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows) -> list:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = reference_component_roots(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints, 4)
    )
    min_doc_id_by_root = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_id_by_root.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_near_duplicate_rows() -> list:
    rng, texts = random.Random(3), []
    for seed in range(6):
        words = generate_text(seed, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edit"
            texts.append(rng.choice([" ", "\n"]).join(words))
    return [*enumerate([*texts, *[texts[0].upper()] * 80]), *EDGE_CASE_ROWS]


def test_components_match_brute_force_reference(spark):
    rows = make_near_duplicate_rows()
    result_df = simhash.near_duplicates(documents(spark, rows))
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(reference_components(rows))


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 512), (4, 7), (0, 7), (1, 7), (3, 7), (7, 30)]
)
def test_edges_yield_same_components_as_all_pairs_within_distance(
    spark, distance, block_size
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, bits, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centres = [rng.getrandbits(64) for _ in range(300)]
    values = centres + [
        flip_random_bits(centre, range(64), distance + i % 2)
        for i, centre in enumerate(centres)
    ]
    values += [
        flip_random_bits(centres[0], range(18, 64, 2), rng.randint(1, 7))
        for _ in range(400)
    ]
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = simhash.near_duplicate_edges(
        fingerprints_df, distance, block_size
    ).collect()
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert len(edges) < 8 * len(fingerprints)


def test_edges_preserve_components_with_enlarged_blocks_and_batched_verification(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 50)
    fingerprints = np.random.default_rng(6).integers(-(2**63), 2**63, 400).tolist()
    assert simhash.estimate_block_size(len(fingerprints), segments=10) == 12
    edges = simhash.near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 19, block_size=2
    ).collect()
    assert edges and reference_component_roots(
        fingerprints, edges
    ) == reference_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, 19)
    )


def test_connected_components_on_long_paths_and_large_star_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 1500)),
    ]
    edges += [rng.sample(range(200, 600), 2) for _ in range(220)]
    edges_df = spark.createDataFrame(
        pa.table({"high": list(map(max, edges)), "low": list(map(min, edges))})
    )
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    actual = dict(connected_components(edges_df, tasks=3).collect())
    assert actual == {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize(
    "other_column", ["id", "0 AS id"], ids=["different", "repeated"]
)
def test_salted_join_spreads_skewed_key_across_partitions(spark, other_column):
    skewed_df = spark.range(8000).selectExpr(other_column, "id div 8000 AS key")
    lookup_df = spark.range(9).selectExpr("id AS key", "7 AS v")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_left_join(skewed_df, lookup_df, "key").selectExpr(
            "spark_partition_id() AS task", "v"
        )
        partition_counts = joined_df.groupBy("task", "v").count().collect()
    assert {row.v for row in partition_counts} == {7} and sum(
        row["count"] for row in partition_counts
    ) == 8000
    assert max(row["count"] for row in partition_counts) < 2500


def test_deduplication_keeps_one_row_per_component(spark):
    rows = make_near_duplicate_rows()
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            rows, reference_components(rows), strict=True
        )
        if doc_id == component_id
    }
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_simhash_components_query_matches_reference(spark, capture):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(
            read_texts(capture)
        )
    ]
    assert sorted_rows(
        queries.simhash_components(spark, capture).collect()
    ) == sorted_rows(expected)
