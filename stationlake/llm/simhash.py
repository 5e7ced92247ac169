"""Near-duplicate detection using SimHash (Charikar, 2002) with exact, tiled fingerprint comparison.

Each task sorts its fingerprints by popcount and splits them into tiles. It computes Hamming distances between tiles
with XOR and popcount, skipping pairs whose popcounts alone differ by more than the radius. Comparing all tiles would
be quadratic in corpus size, so fingerprints are bucketed by bit masks, using enough masks that any two within the
radius share a bucket. No match is missed, and the number of comparisons per fingerprint stays bounded.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
)

from stationlake.llm.documents import (
    DOC_KEY,
    corpus_sort_key,
    doc_key_columns,
    stored,
    unique_column_name,
    join_results,
)
from stationlake.llm.expressions import text_or_empty
from stationlake.operators.components import connected_components
from stationlake.operators.skew import skew_join

SEED = 42
TILE_SIZE = 256
SHINGLES_PER_CHUNK = 65_535


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if over half of the word shingles' XXH64 hashes have it set."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(shingle, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def with_simhash_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, block_rows: int = 4096
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Fingerprints match if their Hamming distance is at most ``radius``. They are built from ``shingle``-word shingles,
    splitting on ASCII whitespace and lowercasing A-Z. A shorter text forms a single shingle. A null text or one with no
    words has fingerprint 0, which matches like any other. ``component_id`` is null only if all ids in the group are.

    Each task compares about ``block_rows`` fingerprints. This setting affects performance only, not the result.
    """
    groups = _find_duplicate_groups(docs, shingle, radius, block_rows)
    groups = groups.withColumn("component_id", col("first.doc_id"))
    return join_results(
        docs,
        groups,
        lambda group: {name: group[name] for name in ("fingerprint", "component_id")},
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, block_rows: int = 4096
) -> DataFrame:
    """Keep exactly one row per :func:`with_simhash_groups` group, with its columns unchanged.

    The row with the smallest id (nulls last) is kept. Ties are broken by smallest text hash, then arbitrarily.
    """
    copies_col = unique_column_name(docs, "copies")
    canonical = _find_duplicate_groups(docs, shingle, radius, block_rows).filter(
        corpus_sort_key() == col("first")
    )
    canonical = stored(canonical.select(*DOC_KEY, "copies"))
    with_copies = join_results(
        docs, canonical, lambda result: {copies_col: coalesce(result["copies"], lit(0))}
    )
    deduplicated = with_copies.filter(col(copies_col) == 1)
    if not canonical.filter("copies > 1").isEmpty():
        deduplicated = deduplicated.union(
            with_copies.filter(col(copies_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(copies_col)


def _find_duplicate_groups(
    docs: DataFrame, shingle: int, radius: int, block_rows: int
) -> DataFrame:
    """Return each ``DOC_KEY`` with its ``copies`` count, ``fingerprint`` and group's canonical document (``first``)."""
    if shingle < 1 or not 0 <= radius < 32:
        raise ValueError(
            "A shingle needs at least one word, and the radius must be from 0 to 31."
        )

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle) for text in texts], pa.int64()
        )

    hashed_docs = docs.select(
        *doc_key_columns(),
        simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    hashed_docs = stored(
        hashed_docs.groupBy(*DOC_KEY, "fingerprint").agg(count("*").alias("copies"))
    )
    nodes = stored(
        hashed_docs.groupBy("fingerprint").agg(F.min(corpus_sort_key()).alias("first"))
    )
    edges = stored(find_spanning_edges(nodes.select("fingerprint"), radius, block_rows))
    members = stored(
        connected_components(edges).select(
            col("node").alias("fingerprint"), "component"
        )
    )
    canonical = stored(
        members.join(nodes, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    connected_nodes = skew_join(members, canonical, ["component"]).drop("component")
    canonical_by_fingerprint = stored(
        nodes.join(members, "fingerprint", "anti").unionByName(connected_nodes)
    )
    return skew_join(hashed_docs, canonical_by_fingerprint, ["fingerprint"])


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, block_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be distinct. Skewed buckets are split into slices, and each pair of slices is a separate task.
    A task emits fewer edges than it has fingerprints, regardless of how many pairs match.
    """
    masks = bucket_masks(
        radius, math.ceil(math.log2(max(1.0, fingerprints.count() / block_rows)))
    )
    bucket_keys = array(
        *(col("fingerprint").bitwiseAND(mask - (mask >> 63 << 64)) for mask in masks)
    )
    bucketed = fingerprints.select(
        "fingerprint", posexplode(bucket_keys).alias("mask", "bucket")
    )
    n_slices = ceil(count("*") / (2 * block_rows)).cast("int").alias("slices")
    skewed_buckets = stored(
        bucketed.groupBy("mask", "bucket").agg(n_slices).filter("slices > 1")
    )
    sliced = (
        skew_join(bucketed, skewed_buckets, ["mask", "bucket"], "left")
        .fillna({"slices": 1})
        .withColumn("own", pmod(F.hash("fingerprint"), "slices"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    )

    def find_block_edges(block: pa.Table) -> pa.Table:
        values = block["fingerprint"].to_numpy().view(np.uint64)
        slice_ids = block["own"].to_numpy()
        nodes, roots = _find_local_components(
            [values[slice_ids == i] for i in np.unique(slice_ids)], radius
        )
        return pa.table({"a": nodes.view(np.int64), "b": roots.view(np.int64)})

    blocks = sliced.groupBy(
        "mask", "bucket", least("own", "other"), greatest("own", "other")
    )
    return blocks.applyInArrow(find_block_edges, "a bigint, b bigint").distinct()


def bucket_masks(radius: int, n_bits: int) -> list[int]:
    """Build masks of about ``n_bits`` bits so that any two fingerprints within ``radius`` agree under at least one.

    At least ``k`` of ``radius + k`` disjoint bit bands must be identical, so each combination of ``k`` forms a mask.
    """
    if n_bits == 0:
        return [0]
    bands_per_mask = max(
        range(1, min(radius, 3) + 2),
        key=lambda k: min(n_bits, k * (64 // (radius + k))),
    )
    band_width = min(
        math.ceil(n_bits / bands_per_mask), 64 // (radius + bands_per_mask)
    )
    bands = [
        ((1 << band_width) - 1) << (band * band_width)
        for band in range(radius + bands_per_mask)
    ]
    return [
        sum(selected_bands) for selected_bands in combinations(bands, bands_per_mask)
    ]


def find_candidate_tile_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Return the start offsets of tile pairs that may contain a match. Both arrays must be sorted by popcount."""

    def get_popcount_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        popcounts = np.bitwise_count(values).astype(np.int64)
        starts = np.arange(0, len(values), TILE_SIZE)
        return popcounts[starts], np.maximum.reduceat(popcounts, starts)

    (left_min, left_max), (right_min, right_max) = get_popcount_bounds(
        left
    ), get_popcount_bounds(right)
    is_candidate = (left_min[:, None] - right_max <= radius) & (
        right_min - left_max[:, None] <= radius
    )
    return map(
        tuple,
        TILE_SIZE
        * np.argwhere(np.triu(is_candidate) if left is right else is_candidate),
    )


def _find_local_components(
    slices: list[np.ndarray], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match fingerprints within one slice or across two, and return the non-root ones with their component roots."""
    slices = [part[np.lexsort((part, np.bitwise_count(part)))] for part in slices]
    left = slices[0]
    right = slices[-1]
    values = np.concatenate(slices)
    roots = np.arange(len(values))
    for row, column in find_candidate_tile_pairs(left, right, radius):
        distances = np.bitwise_count(
            left[row : row + TILE_SIZE, None] ^ right[column : column + TILE_SIZE]
        )
        match_rows, match_columns = np.divmod(
            np.flatnonzero(distances <= radius), distances.shape[1]
        )
        roots = _union_components(
            roots, row + match_rows, len(values) - len(right) + column + match_columns
        )
    is_non_root = roots != np.arange(len(values))
    return values[is_non_root], values[roots[is_non_root]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on the edges (``a``, ``b``) and return each element's root, the smallest index in its set."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
