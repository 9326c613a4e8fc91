"""Detect near-duplicate documents by SetSketch banding, likelihood filtering and exact comparison.

Only the clusters are needed, so all-pairs comparison within an LSH bucket is avoided:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is compared with the leader (smallest id) of each of its buckets. This takes
   linear work and connects most of a large group of near-duplicates.
3. Documents in a bucket that are still unconnected are compared in tiles of bounded size. The
   bucket's largest cluster is not compared with itself.

A candidate pair is skipped only if its documents are known to be connected. For verification,
likely matches are co-located in a block, and each text is shuffled once per block it is compared
with. Each step cleans up its shuffle files, so sketches, bands and texts do not accumulate on disk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from playlytics.graph.components import connected_components
from playlytics.llm import arrays
from playlytics.llm.batches import iter_slices, sanitize_utf8, with_computed
from playlytics.llm.dedup import setsketch
from playlytics.llm.dedup.shingles import Shingles
from playlytics.llm.tables import checkpoint_and_clean_shuffles
from playlytics.operators.skew import join_per_key, shuffle_tasks
from playlytics.session import checkpoint

_TILE_ROWS_PER_SLICE = 2**12
_PAIRS_PER_STEP = 2**14
_SHINGLES_PER_SLOT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability ``(1 - threshold **
    band_registers) ** bands``, three in a million by default. ``block_documents`` bounds per-task
    memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_registers: int = 6
    block_documents: int = 512


def near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and only that document is
    ``kept``. Null, empty and blank texts are never linked. Rows that share a ``doc_id`` are treated
    as one document with the links of all their texts. Rows with a null ``doc_id`` are kept and have
    no cluster. Other columns are ignored.
    """
    sketches = checkpoint(_sketch_documents(documents, config))
    linkable = sketches.filter(col("fingerprint").isNotNull())
    first_doc = F.min(struct("doc_id", "n_shingles", "registers")).alias("first")
    deduplicated = linkable.groupBy("fingerprint").agg(first_doc)
    representatives = checkpoint_and_clean_shuffles(
        deduplicated.select("fingerprint", "first.*")
    )
    edges = _links(documents, representatives, config)
    nodes = representatives.select("fingerprint", col("doc_id").alias("node"))
    clusters = connected_components(nodes, edges).drop("node")
    component = coalesce("component", "doc_id")
    return join_per_key(sketches, clusters, ["fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`near_duplicate_classes`.

    Rows with a null ``doc_id`` are always kept.
    """
    kept_ids = near_duplicate_classes(documents, config).filter("kept").select("doc_id")
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.withColumn("copy", row_number).filter(col("copy") == 1).select("row.*")
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))


def _sketch_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        elements, counts = Shingles(texts, config.shingle_words).hashed_sets()
        hash_halves = (
            elements.view(np.int64),
            arrays.mix64(elements + arrays.GOLDEN_GAMMA).view(np.int64),
        )
        fingerprints = np.stack(
            [
                arrays.row_sums(half, arrays.lengths_to_offsets(counts))
                for half in hash_halves
            ],
            1,
        )
        registers = setsketch.build_sketches(
            elements, counts, config.bands * config.band_registers
        )
        return [counts, _row_bytes(fingerprints), _row_bytes(registers)]

    output_schema = "n_shingles long, fingerprint binary, registers binary"
    sketches = with_computed(
        documents.select("doc_id", "text"),
        sketch_batch,
        [sanitize_utf8()],
        output_schema,
    )
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    return sketches.withColumn(
        "fingerprint", when(is_linkable, col("fingerprint"))
    ).drop("text")


def _links(
    documents: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges that give the same components as verifying every candidate pair."""
    members = checkpoint_and_clean_shuffles(_bucket_members(representatives, config))
    candidates = checkpoint_and_clean_shuffles(
        _candidate_sketches(representatives, members, config)
    )
    texts = documents.select("doc_id", sanitize_utf8().alias("text"))
    ids = candidates.select("doc_id")
    texts = checkpoint_and_clean_shuffles(
        join_per_key(texts, ids, ["doc_id"], "left_semi", ids.count())
    )

    leader_edges = _verify_candidates(
        _leader_candidates(members, candidates, config), texts, config
    )
    clustered = connected_components(
        candidates.withColumn("node", col("doc_id")), leader_edges
    )
    cross_cluster_edges = _verify_candidates(
        _cross_cluster_candidates(members, clustered, config), texts, config
    )
    return cross_cluster_edges.union(clustered.select("doc_id", "component"))


def _bucket_members(representatives: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each non-leader ``doc_id`` per LSH ``bucket``, with the smallest id as ``leader``."""
    band_bytes = config.band_registers * setsketch.REGISTER_DTYPE.itemsize
    band = col("band")
    bucket = xxhash64(
        band, substring("registers", band * band_bytes + 1, lit(band_bytes))
    )
    banded = representatives.withColumn("band", explode(lit(list(range(config.bands)))))
    members = banded.select("doc_id", bucket.alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = checkpoint_and_clean_shuffles(
        id_ranges.filter(col("leader") < col("last")).drop("last")
    )
    with_leader = join_per_key(
        members, shared_buckets, ["bucket"], key_count=shared_buckets.count()
    )
    return with_leader.filter(col("doc_id") != col("leader"))


def _candidate_sketches(
    representatives: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sketches that share any bucket, assigned to blocks by their smallest leader."""
    endpoints = members.select(
        explode(array("doc_id", "leader")).alias("doc_id"), "leader"
    )
    with_leader = representatives.join(
        endpoints.groupBy("doc_id").agg(F.min("leader").alias("leader")), "doc_id"
    )
    num_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT))
    block_counts = with_leader.groupBy("leader").agg(
        ceil(num_slots / config.block_documents).alias("blocks")
    )
    block = xxhash64("leader", pmod(xxhash64("doc_id"), "blocks")).alias("block")
    return join_per_key(with_leader, block_counts, ["leader"]).select(
        "doc_id", "n_shingles", "registers", block
    )


def _leader_candidates(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = members.select("doc_id", "leader").distinct()
    endpoints = posexplode(array("doc_id", "leader")).alias("side", "doc_id")
    tile_rows = pairs.select(array("doc_id", "leader").alias("tile"), endpoints).join(
        candidates, "doc_id"
    )
    return _find_candidate_blocks(
        tile_rows.withColumn("component", col("doc_id")), config
    )


def _cross_cluster_candidates(
    members: DataFrame, clustered: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split each bucket into groups and compare those outside its largest cluster to all groups."""
    with_component = members.join(clustered.select("doc_id", "component"), "doc_id")
    cluster_sizes = with_component.groupBy("bucket", "component").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil(F.max("count") / config.block_documents).alias("inner"),
        ceil((F.sum("count") - F.max("count")) / config.block_documents).alias("outer"),
    )
    unresolved = join_per_key(
        with_component, buckets.filter(col("outer") > 0), ["bucket"]
    )
    inner = col("inner")
    outer = col("outer")
    doc_hash = xxhash64("doc_id")
    in_largest = col("component") == col("largest")
    group = when(in_largest, outer + pmod(doc_hash, inner)).otherwise(
        pmod(doc_hash, outer)
    )
    other_groups = sequence(
        lit(0), when(in_largest, outer).otherwise(outer + inner) - 1
    )
    with_sketches = unresolved.join(clustered.drop("component"), "doc_id")
    tile_rows = with_sketches.withColumn("other", explode(other_groups)).withColumns(
        {
            "tile": array("bucket", least(group, "other"), greatest(group, "other")),
            "side": when(group == col("other"), col("doc_id")).otherwise(group),
        }
    )
    return _find_candidate_blocks(tile_rows, config)


def _find_candidate_blocks(tile_rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Use each tile's sketches to find the block pairs in which each document must be verified."""

    def estimate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["seats"], _TILE_ROWS_PER_SLICE):
                yield _estimate_tile_candidates(batch["seats"][chunk], config)

    tile_row = struct("doc_id", "side", "component", "block", "n_shingles", "registers")
    partitioned = tile_rows.repartition(shuffle_tasks(tile_rows.sparkSession), "tile")
    tiles = partitioned.groupBy("tile").agg(collect_list(tile_row).alias("seats"))
    multi_row_tiles = tiles.filter(size("seats") > 1).select("seats")
    candidates = multi_row_tiles.mapInArrow(
        estimate_candidates, "doc_id long, block long, others array<long>"
    )
    other_blocks = array_distinct(flatten(collect_set("others"))).alias("others")
    block_pairs = (
        candidates.groupBy("doc_id", "block")
        .agg(other_blocks)
        .withColumn("other", explode("others"))
    )
    low = least("block", "other")
    high = greatest("block", "other")
    return block_pairs.select("doc_id", low.alias("low"), high.alias("high"))


def _estimate_tile_candidates(
    tiles: pa.ListArray, config: SimilarityConfig
) -> pa.RecordBatch:
    """List the blocks of each document's likely in-tile matches from another side and cluster."""
    tile_rows = tiles.flatten()
    counts = pc.list_value_length(tiles).to_numpy()
    names = ("doc_id", "side", "component", "block", "n_shingles")
    ids, sides, components, blocks, sizes = (
        tile_rows.field(name).to_numpy() for name in names
    )
    packed, _ = arrays.string_bytes(tile_rows.field("registers"))
    registers = packed.view(setsketch.REGISTER_DTYPE).reshape(len(tile_rows), -1)
    next_rows = np.arange(1, len(tile_rows) + 1)
    pair_counts = np.repeat(counts.cumsum(), counts) - next_rows
    chunk_starts = arrays.run_starts(
        arrays.lengths_to_offsets(pair_counts)[:-1] // _PAIRS_PER_STEP
    )
    unique_ids, doc_codes = np.unique(ids, return_inverse=True)
    unique_blocks, block_codes = np.unique(blocks, return_inverse=True)
    doc_block_keys = []
    for start, end in pairwise([*chunk_starts, len(tile_rows)]):
        a = start + arrays.owners(pair_counts[start:end])
        b = arrays.concat_ranges(next_rows[start:end], pair_counts[start:end])
        should_compare = (sides[a] != sides[b]) & (components[a] != components[b])
        a, b = a[should_compare], b[should_compare]
        likelihood = setsketch.JointLikelihood(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        is_candidate = likelihood.allows(config.threshold)
        a, b = np.append(a[is_candidate], b[is_candidate]), np.append(
            b[is_candidate], a[is_candidate]
        )
        doc_block_keys.append(
            np.unique(doc_codes[a] * len(unique_blocks) + block_codes[b])
        )
    doc_indices, block_indices = np.divmod(
        np.unique(np.concatenate(doc_block_keys)), len(unique_blocks)
    )
    doc_starts = arrays.run_starts(doc_indices)
    doc_blocks = np.empty(len(unique_ids), np.int64)
    doc_blocks[doc_codes] = blocks
    return pa.record_batch(
        {
            "doc_id": unique_ids[doc_indices[doc_starts]].astype(np.int64),
            "block": doc_blocks[doc_indices[doc_starts]],
            "others": arrays.lists_from_offsets(
                unique_blocks[block_indices], np.append(doc_starts, len(block_indices))
            ),
        }
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return a spanning forest per block pair."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        shingles = Shingles(tile["text"].combine_chunks(), config.shingle_words)
        ids = tile["doc_id"].to_numpy()
        order = np.argsort(ids)
        left, right = np.argsort(order)[np.array(shingles.similar_pairs(threshold))]
        root_ids = ids[order][arrays.component_roots(len(ids), left, right)]
        return pa.table({"source": ids[order], "target": root_ids})

    threshold = Fraction(config.threshold).limit_denominator(10**6)
    with_text = candidates.join(texts, "doc_id")
    partitioned = with_text.repartition(
        shuffle_tasks(texts.sparkSession), "low", "high"
    )
    forests = partitioned.groupBy("low", "high").applyInArrow(
        build_spanning_forest, "source long, target long"
    )
    return checkpoint_and_clean_shuffles(forests.filter(col("source") != col("target")))


def _row_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(row_type, len(matrix), [None, pa.py_buffer(matrix)])
