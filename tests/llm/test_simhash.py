"""Tests for SimHash grouping, pigeonring filtering and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from redtag.llm import queries
from redtag.llm.components import connected_components
from redtag.llm.intermediates import checkpoint_compacted
from redtag.llm.pigeonring import RingConfig, find_near_duplicate_components
from redtag.llm.simhash import drop_near_duplicates, near_duplicate_groups
from redtag.operators.frames import local_table
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    prose,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash_dedup(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        yield doc_id, fingerprint, min(
            (
                n
                for n, other in doc_fingerprints
                if other in components[fingerprint] and n is not None
            ),
            default=None,
        )


def make_corpus():
    words, rows = prose(1, 400).split(), []
    for n in range(60):
        words[n * 6] = f"edit{n}"
        rows.append((100 - n, " ".join(words)))
    rows += [(n, "The same FEW words\tagain") for n in range(200, 240)]
    rows += [(241, "the same few  words again"), (242, "two words")]
    return [*rows, (None, prose(905, 80)), *make_edge_case_documents()]


def test_near_duplicate_groups_match_brute_force(spark):
    actual = near_duplicate_groups(
        add_conflicting_columns(documents(spark, make_corpus()))
    ).collect()
    expected = Counter(reference_simhash_dedup(make_corpus()))
    assert (
        Counter(
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        )
        == expected
    )
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 41})
        > 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = add_conflicting_columns(documents(spark, make_corpus()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        (fingerprint, doc_id)
        for doc_id, fingerprint, component in reference_simhash_dedup(make_corpus())
        if doc_id == component
    }
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for _, doc_id in expected
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_hot_keys_are_deduplicated_map_side_before_single_text_shuffle(cramped):
    deduped_df = drop_near_duplicates(
        documents(
            cramped, [(None, None)] * 300 + [(1, prose(1, 60))] * 300 + [(2, "alone")]
        )
    )
    plan_nodes = get_physical_plan(deduped_df).split("\n\n")[1:]
    text_shuffles = [
        i
        for i, node in enumerate(plan_nodes)
        if ") Exchange" in node and "text#" in node
    ]
    partial_limits = [
        i
        for i, node in enumerate(plan_nodes)
        if ") WindowGroupLimit" in node and "Partial" in node
    ]
    assert len(text_shuffles) == 1 and partial_limits[0] < text_shuffles[0]
    assert collect_multiset(deduped_df, "doc_id") == {(None,): 1, (1,): 1, (2,): 1}


@pytest.mark.parametrize(
    "ring", [RingConfig(4, 7), RingConfig(4, 5), RingConfig(3, 8), RingConfig(0, 1)]
)
def test_pigeonring_filter_has_no_false_negatives_within_max_distance(ring):
    bit_combinations = (
        bits
        for count in range(ring.max_distance + 1)
        for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    is_candidate = np.zeros(len(differences), bool)
    for chain, mask in enumerate(ring.key_masks):
        same_bucket = np.flatnonzero(differences & mask == 0)
        is_candidate[
            same_bucket[
                ring.viable(differences[same_bucket], np.full(len(same_bucket), chain))
            ]
        ] = True
    assert is_candidate.all()


def test_chains_prune_nearly_all_random_bucket_collisions():
    ring = RingConfig(4, 7)
    chains = np.arange(100_000) % len(ring.key_masks)
    differences = (
        np.random.default_rng(0).integers(0, 2**64, len(chains), np.uint64)
        & ~ring.key_masks[chains]
    )
    assert len(ring.key_masks) == 35 and len(ring.viable(differences, chains)) < 20


@pytest.mark.parametrize(
    ("session", "tile_rows"), [("cramped", 8), ("spark", 70), ("spark", 1_000)]
)
def test_tiling_skewed_bucket_preserves_components(request, session, tile_rows):
    rng = random.Random(3)
    fingerprints = {
        -(2**63) ^ sum(1 << bit for bit in rng.sample(range(30), rng.randint(4, 8)))
        for _ in range(700)
    }
    fingerprints_df = local_table(
        request.getfixturevalue(session), zip(fingerprints), "fingerprint long"
    )
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = Counter(
        (fingerprint, min(members))
        for fingerprint, members in components.items()
        if len(members) > 1
    )
    assert (
        collect_multiset(
            find_near_duplicate_components(fingerprints_df, RingConfig(4, 7), tile_rows)
        )
        == expected
    )
    assert 10 < len(set(components.values())) < 600


def test_connected_components_on_long_path_and_star_graphs(cramped):
    path = random.Random(5).sample(range(1000, 2000), 120)
    edges = [*pairwise(path), *((500, leaf) for leaf in range(300)), (-1, -2), (-2, -1)]
    result_df = connected_components(local_table(cramped, edges, "a long, b long"))
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_multiset(result_df) == Counter(
        (node, min(members)) for node, members in components.items()
    )


def test_checkpoint_compacts_small_shuffle_partitions(cramped):
    df = cramped.range(250).repartition(40, "id")
    compacted_df = checkpoint_compacted(df, rows_per_file=100)
    assert (compacted_df.rdd.getNumPartitions(), compacted_df.count()) == (
        3,
        250,
    ) and not df.storageLevel.useDisk


def test_near_duplicates_report_matches_brute_force(spark, small_dir):
    expected = {
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_simhash_dedup(
            read_document_texts(small_dir)
        )
    }
    assert set(collect_multiset(queries.near_duplicates(spark, small_dir))) == expected
