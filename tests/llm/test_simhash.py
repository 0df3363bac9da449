"""Tests for SimHash near-duplicate detection and removal."""

import random
from collections import Counter

import pytest

from roadgrade.llm import queries, simhash
from roadgrade.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_documents_df,
    generate_prose,
)


def test_report_matches_all_pairs_comparison(spark, corpus_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = {
        doc_id: (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert collect_by_id(queries.near_duplicate_report(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("max_distance", "tile_side"), [(3, 1024), (3, 40), (4, 1024)])
def test_spanning_edges_preserve_connected_components(spark, max_distance, tile_side):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_flips, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, n_flips))

    centers = [rng.getrandbits(64) for _ in range(400)]
    values = {
        *centers,
        *(
            flip_random_bits(center, rng.randint(1, max_distance + 1))
            for center in centers
        ),
    }
    values |= {
        flip_random_bits(centers[0], rng.randint(3, 7), range(30, 64))
        for _ in range(300)
    }
    fingerprints = {value - 2**63: value for value in values}
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = simhash.find_spanning_edges(
        fingerprints_df, max_distance, tile_side
    ).collect()
    expected = brute_force.connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assert brute_force.connected_components(fingerprints, edges) == expected


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    long_text = generate_prose(1, 3000)
    other_text = generate_prose(2)
    rows = [(doc_id, f"{long_text} {doc_id}") for doc_id in range(10, 40)]
    rows += [
        (None, long_text),
        (5, other_text),
        (5, other_text),
        (6, other_text.upper()),
    ]
    rows += [(6, generate_prose(3)), (None, generate_prose(4)), (7, None), (8, "")]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, rows, clashing=True)
    )
    expected = [
        (10, f"{long_text} 10"),
        (5, other_text),
        (6, generate_prose(3)),
        (None, generate_prose(4)),
        (7, None),
    ]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "en", *CONFLICTING_COLUMN_NAMES) for row in expected
    )
