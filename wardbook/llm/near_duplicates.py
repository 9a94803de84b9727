"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets collapse into one node, and nodes that share a band fall into
the same bucket. Candidate pairs are generated only inside a task, within a *tile* of a few hundred
nodes from one bucket:

1. Each tile compares signatures in batches and returns the nodes that remain in a candidate pair.
2. Only those nodes are joined to their texts. Candidate pairs are verified on the full shingle
   sets, skipping pairs that are already connected, so a tile emits fewer edges than it has nodes.

A bucket too large for one tile is first hash-partitioned into blocks with two different salts,
which connects a large cluster of near duplicates with linear work. Nodes with too many unique
shingles to reach the similarity threshold, including most that only share boilerplate, are then
pruned. Each remaining node outside the bucket's largest component is compared with every other
node, one block pair at a time, so no possible edge is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common.graph import connected_components
from wardbook.common.scratch import working_folder
from wardbook.llm.batches import changes, batched_text_udf
from wardbook.llm.expressions import row_key, text_or_empty
from wardbook.llm.minhash import SKETCH_SCHEMA, Shingles, SimilarityConfig
from wardbook.llm.steps import (
    get_texts_by_keys,
    filter_by_keys,
    materialize_with_shuffle_cleanup,
    exclude_by_keys,
)

# Target maximum node count and text size per block. A tile consists of one or two blocks.
BLOCK_NODES = 256
BLOCK_BYTES = 2 << 20

_TILE_KEYS = ["bucket", "low", "high"]


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``n_shingles``, its group's ``component_id`` and a ``kept`` flag.

    A group is a connected component of the similarity graph, identified by its smallest
    ``doc_id``; rows with that id are kept. Null ids sort last, so they represent a group only if
    all its ids are null. Texts without words never match. Duplicate rows get the same result.
    """
    keyed = docs.select("doc_id", row_key(docs).alias("key"))
    return keyed.join(_assign_representatives(docs, similarity), "key").select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, with the smallest id, even if that id is duplicated."""
    representatives = _assign_representatives(docs, similarity)
    unique_docs = exclude_by_keys(
        docs, representatives.filter("key != leader.key OR count > 1")
    )
    duplicate_keys = representatives.filter("key = leader.key AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    # Rows with the same key can differ only in their other columns, so use those to break ties.
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return unique_docs.union(
        docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
        .join(duplicate_keys, "key", "left_semi")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``count``, ``n_shingles`` and the group representative (``leader``) per row key."""
    row_identity = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    sketched = docs.select(
        "doc_id",
        row_key(docs).alias("key"),
        F.octet_length(text_or_empty(docs)).alias("bytes"),
        batched_text_udf(similarity.sketch, SKETCH_SCHEMA)(text_or_empty(docs)).alias(
            "sketch"
        ),
    )
    with working_folder(docs.sparkSession, "near-copies") as folder:
        sketches = materialize_with_shuffle_cleanup(
            sketched.select("doc_id", "key", "bytes", "sketch.*"), folder
        )
        node_record = F.struct(
            row_identity.alias("leader"), "key", "bytes", "bands", "signature"
        )
        nodes = materialize_with_shuffle_cleanup(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min(node_record).alias("example"))
            .select(
                "digest", "example.*", F.monotonically_increasing_id().alias("node")
            ),
            folder,
        )
        components = _find_connected_components(nodes, docs, similarity, folder)
        linked_nodes = nodes.select("node", "digest", "leader").join(components, "node")
        component_representatives = linked_nodes.groupBy("component").agg(
            F.min("leader").alias("elected")
        )
        node_representatives = components.join(
            materialize_with_shuffle_cleanup(component_representatives, folder),
            "component",
        )
        digest_representatives = nodes.join(
            node_representatives, "node", "left"
        ).select("digest", F.coalesce("elected", "leader").alias("leader"))
        return materialize_with_shuffle_cleanup(
            sketches.groupBy("doc_id", "key", "n_shingles", "digest")
            .count()
            .join(digest_representatives, "digest", "left")
            .select(
                "key",
                "count",
                "n_shingles",
                F.coalesce("leader", row_identity).alias("leader"),
            )
        )


def _find_connected_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(_find_candidate_pairs(tile, similarity)))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    def find_candidates(assignments: DataFrame) -> DataFrame:
        tile_rows = assignments.join(member_sketches, "node")
        return materialize_with_shuffle_cleanup(
            tile_rows.groupBy(*_TILE_KEYS).applyInArrow(prune_tile, tile_rows.schema),
            folder,
        )

    def verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = candidates.join(texts, "key").groupBy(*_TILE_KEYS)
        return materialize_with_shuffle_cleanup(
            tiles.applyInArrow(verify_tile, "source long, target long"), folder
        )

    def compute_components(edges: DataFrame) -> DataFrame:
        endpoints = edges.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        return connected_components(endpoints, edges, folder)

    members = _bucket_members(nodes, folder)
    large_bucket_members = members.filter("blocks > 1")
    sketches = nodes.select("node", "key", "bands", "signature")
    member_sketches = materialize_with_shuffle_cleanup(
        filter_by_keys(sketches, members, "node"), folder
    )
    candidates = find_candidates(_assign_intra_block_tiles(members))

    # Fetch the texts for both the intra-block and cross-block passes in one corpus scan.
    large_bucket_nodes = filter_by_keys(
        member_sketches, large_bucket_members, "node"
    ).select("node", "key")
    required_keys = candidates.select("key").union(large_bucket_nodes.select("key"))
    texts = materialize_with_shuffle_cleanup(
        get_texts_by_keys(
            docs, materialize_with_shuffle_cleanup(required_keys.distinct(), folder)
        ).distinct(),
        folder,
    )
    edges = verify_candidates(candidates, texts)
    components = compute_components(edges)
    if large_bucket_members.isEmpty():
        return components
    large_bucket_nodes = materialize_with_shuffle_cleanup(
        large_bucket_nodes.join(
            filter_by_keys(texts, large_bucket_nodes, "key"), "key"
        ),
        folder,
    )
    linkable_members = large_bucket_members.join(
        _find_unlinkable_nodes(large_bucket_nodes, similarity), "node", "left_anti"
    )
    assignments = _assign_cross_block_tiles(
        linkable_members.join(components, "node", "left"), folder
    )
    extra_edges = verify_candidates(
        find_candidates(assignments), large_bucket_nodes.drop("node")
    )
    return (
        components
        if extra_edges.isEmpty()
        else compute_components(edges.union(extra_edges))
    )


def _blocks_needed(count: Column, size: Column) -> Column:
    return F.ceil(F.greatest(count / BLOCK_NODES, F.least(size / BLOCK_BYTES, count)))


def _bucket_members(nodes: DataFrame, folder: str) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets by membership (keep first)."""
    banded = nodes.select(
        "node", "bytes", F.posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = materialize_with_shuffle_cleanup(
        banded.groupBy("bucket").count().filter("count > 1"), folder
    )
    members = materialize_with_shuffle_cleanup(
        filter_by_keys(banded, shared_buckets, "bucket"), folder
    )
    buckets = (
        members.groupBy("bucket", "band")
        .agg(
            F.count("*").alias("count"),
            F.sum("bytes").alias("size"),
            F.min("node").alias("lowest"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .groupBy("count", "size", "lowest", "roster")
        .agg(F.min_by("bucket", "band").alias("bucket"), F.min("band").alias("band"))
        .select(
            "bucket",
            "band",
            _blocks_needed(F.col("count"), F.col("size")).alias("blocks"),
        )
    )
    return materialize_with_shuffle_cleanup(
        members.join(buckets, ["bucket", "band"]), folder
    )


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each node to one tile in a single-block bucket, or two tiles in a larger bucket."""
    salts = F.when(F.col("blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0]))
    block = F.expr("cut * blocks + pmod(xxhash64(node, bucket, cut), blocks)")
    return members.withColumn("cut", F.explode(salts)).select(
        "bucket",
        "band",
        "node",
        F.lit(None).cast("long").alias("component"),
        *(block.alias(name) for name in ("block", "low", "high")),
    )


def _find_unlinkable_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes with too many unique shingles to reach the similarity threshold."""
    return (
        nodes.withColumn(
            "shingles", batched_text_udf(similarity.hashed_sets, "array<long>")("text")
        )
        .selectExpr("node", "size(shingles) AS size", "shingles")
        .select("node", "size", F.explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *map(
                F.expr,
                ("count(*) AS holders", "min(node) AS node", "min(size) AS size"),
            )
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .count()
        .filter(f"100 * (size - count) < {similarity.percent}L * size")
    )


def _assign_cross_block_tiles(members: DataFrame, folder: str) -> DataFrame:
    """Within a bucket, pair each block of nodes outside the largest component with every block."""
    members = materialize_with_shuffle_cleanup(members, folder)
    largest_components = (
        members.dropna(subset="component")
        .groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    members = members.join(
        materialize_with_shuffle_cleanup(largest_components, folder), "bucket", "left"
    ).withColumn("stray", F.expr("(component = largest) IS NOT TRUE"))

    def count_blocks(condition: Column) -> Column:
        size = F.sum(F.when(condition, F.col("bytes")).otherwise(0))
        return _blocks_needed(F.count_if(condition), size)

    block_counts = members.groupBy("bucket").agg(
        count_blocks(F.col("stray")).alias("strays"),
        count_blocks(~F.col("stray")).alias("others"),
    )
    hash_expr = "xxhash64(node, bucket)"
    return (
        members.join(
            materialize_with_shuffle_cleanup(block_counts.filter("strays > 0"), folder),
            "bucket",
        )
        .withColumn(
            "block",
            F.expr(
                f"if(stray, pmod({hash_expr}, strays), strays + pmod({hash_expr}, others))"
            ),
        )
        .repartition("bucket", "block")
        .withColumn(
            "partner", F.expr("explode(sequence(0, strays + if(stray, others, 0) - 1))")
        )
        .select(
            "bucket",
            "band",
            "node",
            "component",
            "block",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
    )


def _label_known_components(tile: pa.Table) -> np.ndarray:
    """Return an integer label per node, shared by nodes already known to be connected."""
    labels = (
        tile["component"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    return np.where(labels < 0, len(tile) + np.arange(len(tile)), labels)


def _find_candidate_pairs(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return the row index pairs assigned to this tile that pass the sequential test.

    A pair that collides in several bands is evaluated only in the first.
    """
    labels = _label_known_components(tile)
    blocks = tile["block"].to_numpy()
    pair_mask = labels[:, None] < labels
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= blocks[:, None] != blocks
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for earlier_band in bands.T[: tile["band"][0].as_py()]:
        pair_mask &= earlier_band[:, None] != earlier_band
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    return similarity.survivors(
        signatures.reshape(len(tile), -1), np.argwhere(pair_mask)
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    pairs = _find_candidate_pairs(tile, similarity)
    labels = _label_known_components(tile)
    shingles = Shingles(tile["text"].combine_chunks(), similarity.shingle_words)
    in_source = np.zeros(shingles.count, bool)
    edges = []
    run_starts = np.flatnonzero(changes(pairs[:, 0]))
    for source, targets in zip(
        pairs[run_starts, 0], np.split(pairs[:, 1], run_starts[1:])
    ):
        source_shingles = shingles.of(source)
        in_source[source_shingles] = True
        for target in targets[labels[targets] != labels[source]]:
            target_shingles = shingles.of(target)
            if labels[target] != labels[source] and similarity.links(
                np.count_nonzero(in_source[target_shingles]),
                len(source_shingles),
                len(target_shingles),
            ):
                labels[labels == labels[target]] = labels[source]
                edges.append((source, target))
        in_source[source_shingles] = False
    endpoints = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"source": endpoints[:, 0], "target": endpoints[:, 1]})
