"""Group documents by the exact Jaccard similarity of their word shingles.

Only sets that share a PartEnum signature can be similar. Candidate pairs are never materialized, since a
single group of near-duplicates may cover much of a corpus:

1. Deduplicate identical texts, keeping one representative of each.
2. Compare each set with a single pivot, the most typical set that it shares a signature with. Sets similar
   to a pivot form one cluster (the ``family`` column) and need no further comparison with each other; the
   rest form a second, unmatched cluster.
3. Compare clusters that share a signature, and each unmatched cluster with itself, in tiles of bounded
   size. Each tile emits only the edges needed to connect its sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from claimloom.llm.census import HashCounts, get_log2_counts
from claimloom.llm.components import connected_components
from claimloom.llm.frames import (
    select_one_row_per_key,
    salted_join,
    row_key,
    text_column,
    with_group_aggregates,
)
from claimloom.llm.partenum import Signatures
from claimloom.llm.segments import (
    ADDRESS_BITS,
    ROW_BITS,
    Segment,
    map_segments,
    pack_segments,
    total_bytes,
)
from claimloom.llm.texts import build_shingle_sets
from claimloom.sources.scratch import materialize, materialize_result

# Target weight of each side of a tile. A set's weight is its shingle count plus a fixed overhead.
TILE_WEIGHT = 1 << 17
_SET_WEIGHT = 64

# Roughly the length of a word, since there is at most about one signature per word.
_BYTES_PER_SIGNATURE = 6

_Counts = Column | np.ndarray

_SETS = "address long, node long, n_shingles long, shingles array<long>, signatures array<long>"
_TILE = ("host", "host_part", "guest_part")
_SEAT = ("is_host", "node", "shingles")


def similarity_groups(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for
    each row. No similar pair is missed, and every edge is verified on the full sets of 64-bit shingle hashes.

    ``count_links`` adds ``n_links``, the number of other rows similar to each row. This does not materialize
    pairs either, but it compares all distinct texts in a group, which takes time quadratic in their number.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` has one shingle;
    a null or blank text has none and matches nothing. Duplicate rows each get a result. Rows with a null id
    are matched like any other, and ``component_id`` is null only if every id in the group is null.
    Texts are never truncated, and empty input yields empty output.
    """
    grouped = _group_similar_documents(documents, words, threshold, count_links)
    count_cols = ["n_links"] if count_links else []
    return grouped.select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        *count_cols,
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per group of ``similarity_groups``: the smallest id, with ties broken by text hash."""
    canonical_keys = (
        _group_similar_documents(documents, words, threshold)
        .where("key = leader")
        .select("key")
    )
    return select_one_row_per_key(documents, row_key(documents), canonical_keys)


def _group_similar_documents(
    documents: DataFrame, words: int, threshold: float, count_links: bool = False
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, canonical group key (``leader``) and optionally ``n_links``."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)

    def build_groups() -> DataFrame:
        text = text_column(documents)
        digest = F.unhex(F.sha2(text, 256)).alias("digest")
        segments = pack_segments(
            documents.select(row_key(documents).alias("key"), digest, text)
        )
        rows = segments.selectExpr(
            "segment", "posexplode(arrays_zip(key, digest))"
        ).selectExpr(f"shiftleft(segment, {ROW_BITS}) + pos AS address", "col.*")
        sort_key = F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key")
        texts = rows.groupBy("digest").agg(
            F.min("address"), F.min(sort_key), F.count("*")
        )
        texts = materialize(
            texts.toDF("digest", "address", "first", "copies"), "distinct-texts"
        )

        sets = _build_signature_sets(
            segments, texts.select("address"), words, min_jaccard
        )
        candidates = sets.where("size(signatures) > 0")
        members = materialize(
            _assign_pivot_clusters(candidates, min_jaccard), "families"
        )
        components = connected_components(
            _find_spanning_edges(candidates, members, min_jaccard)
        )
        nodes = texts.join(
            sets.select("address", "node", "n_shingles").join(
                components, "node", "left"
            ),
            "address",
        )
        metric_cols = ["n_shingles"]
        if count_links:
            nodes = _with_edge_counts(nodes, candidates, members, min_jaccard)
            metric_cols = [*metric_cols, "n_links"]
        nodes = materialize(
            nodes.withColumn("component", F.coalesce("component", "node")), "components"
        )
        grouped = with_group_aggregates(
            nodes, "component", "address", leader=F.min("first")
        )
        joined = salted_join(
            rows, grouped.select("digest", *metric_cols, "leader"), "digest", "address"
        )
        return joined.selectExpr(
            "key", *metric_cols, "if(n_shingles = 0, key, leader.key) AS leader"
        )

    return materialize_result(documents.sparkSession, build_groups, "similarity-groups")


def _build_signature_sets(
    segments: DataFrame, addresses: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Build the shingle set of each text in ``addresses``, keeping signatures and shingles only for candidates.

    ``node`` packs the percentage of unique signatures above the address bits, so typical sets get small node ids.
    """
    estimated_signatures = total_bytes(segments) // _BYTES_PER_SIGNATURE
    by_segment = addresses.groupBy(F.shiftright("address", ROW_BITS).alias("segment"))
    segment_addresses = by_segment.agg(
        F.sort_array(F.collect_list("address")).alias("addresses")
    )
    segments = segments.select("segment", "text", "lengths").join(
        segment_addresses, "segment", "left"
    )

    def iter_chunks(
        segment: Segment,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        addresses = segment["addresses"].to_numpy()
        for rows, chunk in segment.texts.take(addresses % (1 << ROW_BITS)).chunks():
            yield addresses[rows], *build_shingle_sets(chunk, words)

    def concat_hashes(chunk_signatures: list[Signatures]) -> np.ndarray:
        return np.concatenate(
            [
                np.empty(0, np.uint64),
                *(signatures.hashes for signatures in chunk_signatures),
            ]
        )

    def compute_signatures(segment: Segment) -> np.ndarray:
        return concat_hashes(
            [
                Signatures(shingles, sizes, threshold)
                for _, shingles, sizes in iter_chunks(segment)
            ]
        )

    def build_set_batches(segment: Segment) -> Iterator[pa.RecordBatch]:
        chunks = list(iter_chunks(segment))
        chunk_signatures = [
            Signatures(shingles, sizes, threshold) for _, shingles, sizes in chunks
        ]
        remaining_frequencies = get_log2_counts(
            segment, concat_hashes(chunk_signatures)
        )
        for (addresses, shingles, sizes), signatures in zip(
            chunks, chunk_signatures, strict=True
        ):
            frequencies, remaining_frequencies = np.split(
                remaining_frequencies, [len(signatures.hashes)]
            )
            prefix_signatures, counts, unique_percent = signatures.needed(frequencies)
            shingles = shingles[np.repeat(counts > 0, sizes)]
            yield pa.record_batch(
                {
                    "address": addresses,
                    "node": unique_percent << ADDRESS_BITS | addresses,
                    "n_shingles": sizes,
                    "shingles": to_list_array(
                        shingles.view(np.int64),
                        lengths_to_offsets(sizes * (counts > 0)),
                    ),
                    "signatures": to_list_array(
                        prefix_signatures.view(np.int64), lengths_to_offsets(counts)
                    ),
                }
            )

    segments_with_counts = HashCounts(
        segments, compute_signatures, estimated_signatures
    ).answered(segments)
    return materialize(
        map_segments(segments_with_counts, build_set_batches, _SETS), "shingle-sets"
    )


def _find_spanning_edges(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph."""
    pivot_edges = members.where("family >= 0").select("node", "family")
    tiles = (
        _build_tiles(sets, members, F.col("family") < 0)
        .select(*_TILE, *_SEAT)
        .groupBy(*_TILE)
    )
    return pivot_edges.union(
        tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold), "guest long, host long"
        )
    )


def _with_edge_counts(
    texts: DataFrame, sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``n_links`` to each distinct text: its other ``copies`` plus all copies of similar texts."""
    tiles = _build_tiles(
        sets, members.join(texts.select("node", "copies"), "node"), F.lit(True)
    )
    tiles = tiles.select(*_TILE, *_SEAT, "family", "copies").groupBy(*_TILE)
    tile_counts = tiles.applyInArrow(
        lambda tile: _count_tile_neighbours(tile, threshold), "node long, partners long"
    )
    neighbour_counts = tile_counts.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    n_links = F.expr("if(n_shingles = 0, 0, copies - 1 + coalesce(partners, 0))")
    return (
        texts.join(neighbour_counts, "node", "left")
        .withColumn("n_links", n_links)
        .drop("partners")
    )


def _assign_pivot_clusters(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` with its ``weight`` and cluster id ``family``: its pivot if similar, else ``~pivot``."""
    postings = sets.select("node", F.explode("signatures").alias("signature"))
    candidate_pivots = with_group_aggregates(
        postings, "signature", "node", pivot=F.min("node")
    )
    node_pivots = materialize(
        candidate_pivots.groupBy("node").agg(F.min("pivot").alias("pivot")), "pivots"
    )

    node_sets = sets.select("node", "n_shingles", "shingles")
    pivot_sets = node_sets.toDF("pivot", "pivot_size", "pivot_shingles")
    pairs = salted_join(node_pivots.where("node != pivot"), pivot_sets, "pivot", "node")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    matches_pivot = _is_similar(
        overlap, F.col("n_shingles") + F.col("pivot_size"), threshold
    )
    cluster_id = F.when(F.col("pivot").isNull(), F.col("node")).when(
        matches_pivot, F.col("pivot")
    )
    weight = F.col("n_shingles") + _SET_WEIGHT
    return node_sets.join(pairs, "node", "left").select(
        "node",
        weight.alias("weight"),
        cluster_id.otherwise(F.bitwise_not("pivot")).alias("family"),
    )


def _build_tiles(
    sets: DataFrame, members: DataFrame, needs_self_join: Column
) -> DataFrame:
    """Partition both sides of each candidate cluster pair into tiles.

    The lower-weight cluster is the probe side (``guest``) and the other is the build side (``host``). Even a
    signature shared by many sets spans few clusters, since each set's pivot is at least as typical as all of them.
    """
    weights = members.groupBy("family").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("sets")
    )
    postings = (
        sets.join(members, "node")
        .select("family", F.explode("signatures").alias("signature"))
        .distinct()
    )
    cross_pairs = postings.join(postings.toDF("other", "signature"), "signature").where(
        "family < other"
    )
    self_pairs = weights.where(needs_self_join & (F.col("sets") > 1)).select(
        "family", "family"
    )
    pairs = cross_pairs.select("family", "other").distinct().union(self_pairs)
    weighted_pairs = pairs.join(weights, "family").join(
        weights.toDF("other", "other_weight", "other_sets"), "other"
    )
    join_plan = weighted_pairs.selectExpr(
        "if(weight < other_weight, family, other) AS guest",
        "if(weight < other_weight, other, family) AS host",
        "least(weight, other_weight) AS guest_weight",
        f"ceil(greatest(weight, other_weight) / {TILE_WEIGHT}) AS host_parts",
    )
    join_plan = materialize(join_plan, "meetings")
    probe_parts = F.ceil(F.sum("guest_weight") / TILE_WEIGHT).alias("guest_parts")
    grids = join_plan.groupBy("host", "host_parts").agg(probe_parts)

    build_side = grids.selectExpr("host AS family", "true AS is_host", "*")
    probe_side = (
        join_plan.select("guest", "host")
        .join(grids, "host")
        .selectExpr("guest", "false", *grids.columns)
    )
    tile_rows = salted_join(members, build_side.union(probe_side), "family", "node")
    for side, is_on_side in (("host", "is_host"), ("guest", "NOT is_host")):
        parts_expr = f"if({is_on_side}, array(pmod(xxhash64(node), {side}_parts)), sequence(0, {side}_parts - 1))"
        tile_rows = tile_rows.withColumn(f"{side}_part", F.explode(F.expr(parts_expr)))
    return tile_rows.join(sets, "node")


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one edge from each probe set to each build-side component that it matches."""
    build, probe = _split_build_and_probe(tile)
    nodes = build["node"].to_numpy()
    components = np.arange(len(build))
    edges = []
    for probe_node, matches in zip(
        probe["node"].to_pylist(),
        _find_similar_sets(build, probe, threshold),
        strict=True,
    ):
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges.extend(
                (probe_node, build_node)
                for build_node in nodes[matches[first_indices]].tolist()
            )
            components[np.isin(components, matched_components)] = matched_components[0]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["guest", "host"])


def _count_tile_neighbours(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Count the copies of other texts that are similar to each set.

    A pair within one cluster is compared twice, once with each set as the probe, so only the probe is updated.
    """
    build, probe = _split_build_and_probe(tile)
    nodes = build["node"].to_numpy()
    copies = build["copies"].to_numpy()
    neighbour_counts = np.zeros(len(tile), np.int64)
    probe_rows = probe.select(["node", "copies", "family", "host"]).to_pylist()
    for i, (probe_row, matches) in enumerate(
        zip(probe_rows, _find_similar_sets(build, probe, threshold), strict=True)
    ):
        neighbour_counts[len(build) + i] = copies[
            matches[nodes[matches] != probe_row["node"]]
        ].sum()
        if probe_row["family"] != probe_row["host"]:
            neighbour_counts[matches] += probe_row["copies"]
    return pa.table(
        {
            "node": np.concatenate([nodes, probe["node"].to_numpy()]),
            "partners": neighbour_counts,
        }
    )


def _split_build_and_probe(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_host"]), tile.filter(pc.invert(tile["is_host"]))


def _find_similar_sets(
    build: pa.Table, probe: pa.Table, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield the indices of the build rows similar to each probe set, using an inverted index of the build side.

    Near-duplicates would share almost every posting list, so each set is encoded as its symmetric difference
    from the shingles that most build sets contain. These deltas are small and preserve pairwise differences.
    """
    shingles, counts = np.unique(
        pc.list_flatten(build["shingles"]).to_numpy(), return_counts=True
    )
    delta_encode = partial(
        np.setxor1d, shingles[2 * counts > len(build)], assume_unique=True
    )
    deltas = [delta_encode(build_set) for build_set in build["shingles"].to_numpy()]
    index_keys = np.concatenate([shingles[:0], *deltas])
    lengths = np.fromiter(map(len, deltas), np.int64)
    order = np.argsort(index_keys)
    index_keys = index_keys[order]
    index_rows = lengths_to_parent_indices(lengths)[order]

    sizes = pc.list_value_length(build["shingles"]).to_numpy().astype(np.int64)
    for probe_set in probe["shingles"].to_numpy():
        probe_delta = delta_encode(probe_set)
        size_sums = sizes + len(probe_set)
        starts = np.searchsorted(index_keys, probe_delta)
        postings = concat_ranges(
            starts, np.searchsorted(index_keys, probe_delta, "right") - starts
        )
        distances = (
            lengths
            + len(probe_delta)
            - 2 * np.bincount(index_rows[postings], minlength=len(build))
        )
        yield np.flatnonzero(
            _is_similar((size_sums - distances) // 2, size_sums, threshold)
        )


def _is_similar(overlap: _Counts, size_sum: _Counts, threshold: Fraction) -> _Counts:
    """Evaluate ``overlap / (size_sum - overlap) >= threshold`` in integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
