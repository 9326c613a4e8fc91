"""Detect near-duplicate embeddings by collision counting within bounded-size LSH cells.

A window on one projection covers a fixed fraction of all vectors, so counting over a whole label
would be quadratic. Random hyperplanes first partition each label into cells, with more cells for
larger labels, across several hash tables. Each pair is handled in the first table where it shares
a cell. Cells that are still oversized, due to many near-duplicates, are split into tiles. A tile
emits a count and one edge per vector rather than all of its pairs.

Tiles are searched in passes that each clean up their shuffle files, so disk usage stays at a fixed
multiple of the vector data regardless of the table count. All other steps move only ids and hashes.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playlytics.graph.components import connected_components
from playlytics.llm import arrays
from playlytics.llm.batches import with_computed
from playlytics.llm.dedup.projections import CollisionSearch, normalize_rows
from playlytics.llm.tables import checkpoint_and_clean_shuffles
from playlytics.operators.skew import join_per_key, shuffle_tasks
from playlytics.session import checkpoint, checkpoint_with_metrics

_GROUP_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "table", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]


def embedding_classes(
    embeddings: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    cell_vectors: int = 8192,
    copies_per_pass: float = 2,
) -> DataFrame:
    """Cluster embeddings, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two rows are linked if they have the same non-null ``label`` and the cosine similarity of their
    ``embedding`` meets the threshold. ``component_id`` is the smallest id in the connected
    component, and only that row is ``kept``. Vectors that are null, empty or zero, or contain a
    null or non-finite value, are never linked, nor are vectors of different lengths. Rows are
    deterministically deduplicated by ``vec_id``, preferring one that can be linked. Rows with a
    null id are dropped. Other columns are ignored.

    Args:
        embeddings: The rows to compare.
        search: The similarity threshold and the target recall at that threshold.
        cell_vectors: Target vectors per cell. Trades task work and memory against shuffle volume.
        copies_per_pass: Shuffle budget per pass, as a multiple of the size of the vector data.
    """
    fingerprinted = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), _fingerprint().alias("fingerprint"), "embedding"
    )
    id_fingerprints = checkpoint(
        fingerprinted.groupBy("vec_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    by_fingerprint = id_fingerprints.filter(col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    nodes = by_fingerprint.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    vectors = fingerprinted.drop("vec_id").dropDuplicates(["fingerprint"])
    points = checkpoint_and_clean_shuffles(
        _assign_lsh_cells(nodes, vectors, search, cell_vectors)
    )

    passes = _plan_tile_passes(points, cell_vectors, copies_per_pass)
    edges = reduce(
        DataFrame.union,
        [checkpoint_and_clean_shuffles(_links(tiles, search)) for tiles in passes],
    )
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    clusters = connected_components(nodes.join(degrees, "node", "left"), edges)
    component = coalesce("component", "vec_id")
    clustered = join_per_key(id_fingerprints, clusters, ["fingerprint"], "left")
    return clustered.fillna({"links": 0, "copies": 1}).select(
        "vec_id",
        (col("links") + col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _fingerprint() -> Column:
    """Build a struct of label, length and 128-bit hash, or null if the vector cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    hashes = (
        xxhash64(lit(salt), "embedding").alias(f"hash{salt}") for salt in range(2)
    )
    return when(
        is_valid, struct("label", F.size("embedding").alias("dimensions"), *hashes)
    )


def _assign_lsh_cells(
    nodes: DataFrame, vectors: DataFrame, search: CollisionSearch, cell_vectors: int
) -> DataFrame:
    """Add each node's vector, its group's hyperplane count (``bits``) and its LSH ``cells``."""

    def compute_cells(vectors: pa.ListArray, bits: pa.Array) -> list:
        shapes = np.stack(
            [pc.list_value_length(vectors).to_numpy(), bits.to_numpy()], axis=1
        )
        cells = [None] * len(vectors)
        for shape in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == shape).all(axis=1))
            for row, row_cells in zip(
                indices,
                search.cells(_to_unit_vectors(vectors.take(indices)), int(shape[1])),
            ):
                cells[row] = row_cells
        return [cells]

    keyed_nodes = nodes.withColumns(
        {name: col("fingerprint")[name] for name in _GROUP_KEYS}
    )
    target_bits = ceil(log2(count("*") / cell_vectors))
    bits = when(target_bits >= search.min_bits, target_bits).otherwise(0).alias("bits")
    groups, metrics = checkpoint_with_metrics(
        keyed_nodes.groupBy(*_GROUP_KEYS).agg(bits), count=count("*")
    )
    with_bits = join_per_key(
        keyed_nodes, groups, _GROUP_KEYS, key_count=metrics["count"]
    )
    points = with_bits.join(vectors, "fingerprint").drop("fingerprint")
    return with_computed(
        points, compute_cells, [col("embedding"), col("bits")], "cells array<long>"
    )


def _plan_tile_passes(
    points: DataFrame, cell_vectors: int, copies_per_pass: float
) -> list[DataFrame]:
    """Replicate each point per table and per block of its cell, then split tiles into passes."""
    exploded = points.select("*", posexplode("cells").alias("table", "cell"))
    exploded = exploded.withColumn("crowd", xxhash64(*_CELL_KEYS))
    size = col("size")
    num_blocks = greatest("blocks", lit(1))
    cell_sizes, metrics = checkpoint_with_metrics(
        exploded.groupBy("table", "crowd")
        .agg(count("*").alias("size"))
        .withColumn("blocks", F.round(size / cell_vectors).cast("long")),
        crowded=count_if(num_blocks > 1),
        copies=try_divide(
            F.sum(size * num_blocks), F.sum(when(col("table") == 0, size))
        ),
    )
    oversized_cells = cell_sizes.filter(num_blocks > 1).select("crowd", "blocks")
    with_blocks = join_per_key(
        exploded, oversized_cells, ["crowd"], "left", metrics["crowded"]
    )
    block = pmod(xxhash64("node"), num_blocks)
    tiles = with_blocks.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    ).select(
        *_CELL_KEYS,
        least(block, "other").alias("low"),
        greatest(block, "other").alias("high"),
        (block > col("other")).alias("is_high"),
        "bits",
        "node",
        "copies",
        "embedding",
    )
    num_passes = math.ceil((metrics["copies"] or 1) / copies_per_pass)
    pass_id = pmod(xxhash64(*_TILE_KEYS), lit(num_passes))
    return [tiles.filter(pass_id == i) for i in range(num_passes)]


def _links(tiles: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return each linked point's number of matching rows and smallest connected node, per tile."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("node"), search)

    partitioned = tiles.repartition(shuffle_tasks(tiles.sparkSession), *_TILE_KEYS)
    return partitioned.groupBy(*_TILE_KEYS).applyInArrow(
        find_links, "source long, target long, links long"
    )


def _search_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    nodes, copies, is_high = (
        tile[name].to_numpy() for name in ("node", "copies", "is_high")
    )
    table, bits, low, high = (
        tile[name][0].as_py() for name in ("table", "bits", "low", "high")
    )
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
    earlier_cells = search.cells(unit_vectors, bits).T[:table]
    queries = np.flatnonzero(~is_high)
    targets = queries if low == high else np.flatnonzero(is_high)
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns in search.candidates(
        unit_vectors[queries], None if low == high else unit_vectors[targets]
    ):
        a, b = queries[rows], targets[columns]
        for cells in earlier_cells:
            is_new_pair = cells[a] != cells[b]
            a, b = a[is_new_pair], b[is_new_pair]
        is_match = search.verify(unit_vectors, a, b)
        a, b = a[is_match], b[is_match]
        np.add.at(degrees, a, copies[b])
        np.add.at(degrees, b, copies[a])
        roots = arrays.component_roots(len(tile), roots[a], roots[b])[roots]
    return pa.table({"source": nodes, "target": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))
