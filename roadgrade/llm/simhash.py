"""Near-duplicate detection with SimHash, using an anchor-point join over a covering code.

Anchors are the codewords of a covering code (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances
Using MapReduce", 2014). Every value is within the covering radius of its home anchor, so any value within a threshold
of it is within radius plus threshold of that anchor. Each fingerprint is replicated to all anchors in that range, and
each anchor compares its home fingerprints (hosts) with all the fingerprints it receives (guests).

A code over all 64 bits would need about 10,000 replicas of each fingerprint. Two fingerprints at Hamming distance `d`
differ in at most `d // 2` bits of one half, so each half is covered instead, by the perfect Hamming code of length 31
and radius 1. At distance 3 this takes at most 32 replicas, distributed over 2**27 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrade.llm.batches import map_texts
from roadgrade.llm.findings import document_key, select_one_per_key, without
from roadgrade.operators.joins import lookup_join
from roadgrade.operators.regions import connected_components
from roadgrade.sources.scratch import checkpoint, checkpoint_summary
from roadgrade.sources.tables import create_small_df

SEED = 42
CODE_BITS, COVERING_RADIUS = 31, 1
MAX_DISTANCE = 7

# Skewed anchors with more than TILE_SIDE fingerprints are tiled. Sizes are estimated from a 1-in-CENSUS_STEP sample.
TILE_SIDE, CENSUS_STEP = 1024, 32

# The number of shingle hashes, and of edges, that a task buffers before reducing them.
HASHES_HELD, LINKS_HELD = 2**16, 2**20


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per input row: `key`, `doc_id`, `fingerprint` and `leader`, the smallest key in its group.

    A group is a connected component of the graph linking fingerprints within `max_distance` bits of each other. Null
    and empty texts have fingerprint 0 and are grouped like any other. A row with a null id is the leader only if all
    ids in its group are null. Exact duplicates share a fingerprint and are compared once, and document pairs are never
    materialized.
    """
    fingerprints = checkpoint(
        docs.select(
            document_key().alias("key"),
            simhash_fingerprint("text", shingle_words).alias("node"),
        )
    )
    rank = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    nodes = checkpoint_summary(
        fingerprints.groupBy("node").agg(
            F.min(rank).alias("rank"), F.count("*").alias("size")
        )
    )
    components = connected_components(
        find_spanning_edges(
            nodes.select(F.col("node").alias("fingerprint")), max_distance
        )
    )
    nodes_with_root = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = nodes_with_root.groupBy("root").agg(
        F.min("rank")["key"].alias("leader"), F.sum("size").alias("n_members")
    )
    node_leaders = lookup_join(
        nodes_with_root, groups.where("n_members > 1"), ["root"], "inner"
    ).select("node", "leader")
    docs_with_leader = lookup_join(fingerprints, node_leaders, ["node"])
    return docs_with_leader.selectExpr(
        "key", "key.doc_id", "node AS fingerprint", "coalesce(leader, key) AS leader"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each group of `find_near_duplicate_groups`.

    If several rows share that id and text, one of them is kept. Only this case needs an extra pass over the documents.
    """
    key_counts = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", "leader")
        .count()
    )
    duplicates = key_counts.where("key != leader OR count > 1").selectExpr(
        "key", "key = leader AS is_leader"
    )
    duplicates = checkpoint_summary(duplicates)
    unique_docs = without(docs, duplicates)
    duplicated_leaders = duplicates.where("is_leader")
    return (
        unique_docs
        if duplicated_leaders.isEmpty()
        else unique_docs.union(select_one_per_key(docs, duplicated_leaders))
    )


def simhash_fingerprint(col_name: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms a
    single shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(col_name, hash_batch, "long")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIDE
) -> DataFrame:
    """Return edges `a`, `b` between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    sample = _assign_to_anchors(
        fingerprints.where(F.pmod(F.hash("fingerprint"), F.lit(CENSUS_STEP)) == 0),
        max_distance,
    )
    n_rows, n_columns = (
        F.ceil(count * CENSUS_STEP / tile_size)
        for count in (F.count_if("is_home"), F.count("*"))
    )
    grid_sizes = sample.groupBy("anchor").agg(
        F.greatest(n_rows, F.lit(1)).alias("n_rows"), n_columns.alias("n_columns")
    )
    replicas = lookup_join(
        _assign_to_anchors(fingerprints, max_distance),
        grid_sizes.where("n_columns > 1"),
        ["anchor"],
    )

    # Replicate hosts across a row of the anchor's tile grid and guests down a column, so each pair is compared once.
    join_sides = replicas.fillna(1, ["n_rows", "n_columns"]).selectExpr(
        "*", "explode(if(is_home, array(true, false), array(false))) AS is_host"
    )
    salted = join_sides.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(is_host, n_rows, n_columns)) AS own",
        "explode(sequence(0, if(is_host, n_columns, n_rows) - 1)) AS other",
    )
    tile_id = F.expr(
        "if(is_host, own * n_columns + other, other * n_columns + own) AS tile"
    )
    tiles = salted.groupBy("anchor", tile_id).agg(
        F.expr("collect_list(fingerprint) FILTER (WHERE is_host) AS hosts"),
        F.expr("collect_list(fingerprint) FILTER (WHERE NOT is_host) AS guests"),
    )
    candidate_tiles = tiles.where(
        "size(hosts) > 0 AND size(guests) > 0 AND (size(guests) > 1 OR hosts != guests)"
    )
    return candidate_tiles.select("hosts", "guests").mapInArrow(
        partial(_compare_fingerprints, max_distance), "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(hashes, HASHES_HELD)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(chunk) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _assign_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a row for every anchor within the covering radius plus the threshold of either half of a fingerprint."""
    # A value's syndrome is the XOR of the 1-based positions of its set bits, and is 0 for a codeword. Nearby codewords
    # are therefore reached by the bit flips with the same syndrome as the value. MAX_DISTANCE gives 36,457 flip masks.
    flip_masks = [
        (
            reduce(xor, positions, 0),
            sum(1 << position - 1 for position in positions),
            weight <= COVERING_RADIUS,
        )
        for weight in range(COVERING_RADIUS + max_distance // 2 + 1)
        for positions in combinations(range(1, CODE_BITS + 1), weight)
    ]
    syndrome_table = create_small_df(
        fingerprints.sparkSession,
        flip_masks,
        "syndrome int, flip long, is_home boolean",
    )
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if bit + 1 >> row & 1)
        for row in range(CODE_BITS.bit_length())
    ]
    syndrome = reduce(
        add,
        (
            F.expr(f"bit_count(value & {mask}) % 2 * {1 << row}")
            for row, mask in enumerate(parity_masks)
        ),
    )
    halves = fingerprints.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
    values = halves.selectExpr(
        "*", f"shiftright(fingerprint, 32 * half) & {2**CODE_BITS - 1} AS value"
    )
    with_flips = values.withColumn("syndrome", syndrome).join(
        F.broadcast(syndrome_table), "syndrome"
    )
    return with_flips.selectExpr(
        "fingerprint", "2 * (value ^ flip) + half AS anchor", "is_home"
    )


def _compare_fingerprints(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_buffered = [], 0
    for batch in batches:
        for tile in zip(batch["hosts"], batch["guests"]):
            hosts, guests = (side.values.to_numpy().view(np.uint64) for side in tile)
            rows, columns = np.nonzero(
                np.bitwise_count(hosts[:, None] ^ guests) <= max_distance
            )
            edge_buffer.append(np.stack([hosts[rows], guests[columns]]).view(np.int64))
            n_buffered += len(rows)
            if n_buffered >= LINKS_HELD:
                yield _to_star_edges(np.hstack(edge_buffer))
                edge_buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_star_edges(np.hstack(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[parents[non_roots]]})
