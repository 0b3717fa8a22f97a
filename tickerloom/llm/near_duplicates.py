"""Near-duplicate document detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes that share an LSH band share a bucket, whose leader is its minimum node ID. Buckets with
   the same leader form one candidate group, so a node is shuffled once for multiple bands.
3. Tasks compare the nodes of a candidate group in bounded-size tiles, first by sketch and then by
   exact Jaccard similarity. Only edges that merge components are emitted, so candidate pairs are
   never materialized as rows.
4. A candidate group too large for one tile is first compared with its leader only. This connects
   most of a large component, and only the remaining nodes are then compared with all others.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import lengths_to_offsets, list_column, concat_ranges
from tickerloom.llm.hyperminhash import (
    ShingleSets,
    band_width,
    bands,
    estimate_jaccard,
    leading_zero_probabilities,
)
from tickerloom.llm.tables import (
    ROW_KEY,
    drop_rows,
    join_documents,
    select_rows_by_key,
    row_key,
)
from tickerloom.llm.words import map_text_batches
from tickerloom.operators.components import find_component_roots
from tickerloom.operators.joins import join_lookup
from tickerloom.settings import PositiveIntSetting
from tickerloom.sources.scratch import materialize, scratch_scope, short_lived_shuffles

# Target number of shingles on each side of a tile.
TILE_SHINGLES = PositiveIntSetting("spark.tickerloom.tileShingles", 1 << 19)

# Per-node sketch overhead used when sizing tiles, measured in shingles.
_SKETCH_COST = 256

# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_SKETCH_SCHEMA = """
    doc_id long, id_hash long, text_hash long, n_shingles long, fingerprint string,
    registers binary, bands array<long>
"""
_EDGE_SCHEMA = "node long, neighbour long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words and the minimum Jaccard similarity for texts to be near-duplicates."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"expected width >= 1 and 0 < threshold <= 1, got {self}")


def sketch(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, row key, `n_shingles`, `fingerprint`, `registers` and `bands`."""
    width = band_width(config.threshold)

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets.of(batch["text"], config.width)
        registers = shingle_sets.registers()
        band_hashes = bands(registers, width)
        return pa.record_batch(
            {
                **{name: batch[name] for name in ["doc_id", *ROW_KEY]},
                "n_shingles": shingle_sets.sizes,
                "fingerprint": list(
                    map(xxhash.xxh3_128_hexdigest, shingle_sets.as_bytes())
                ),
                "registers": [row.tobytes() for row in registers.astype("<u2")],
                "bands": list_column(
                    band_hashes.ravel(), [band_hashes.shape[1]] * len(band_hashes)
                ),
            }
        )

    texts = documents.select(F.col("doc_id").cast("long"), *row_key(), "text")
    return map_text_batches(texts, sketch_batch, _SKETCH_SCHEMA)


def _with_shingle_sets(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add each node's `shingles`, recomputed from its representative document."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets.of(batch["text"], config.width)
        return pa.record_batch(
            {"node": batch["node"], "shingles": shingle_sets.as_bytes()}
        )

    node_keys = nodes.select("node", *ROW_KEY)
    texts = join_documents(
        documents.select(*row_key(), "text"), node_keys, ROW_KEY, "inner"
    )
    shingle_sets = map_text_batches(
        texts.select("node", "text").distinct(),
        shingle_batch,
        "node long, shingles binary",
    )
    return nodes.select("node", "n_shingles", "registers", "bands").join(
        shingle_sets, "node"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges between a tile's similar probe and target nodes, skipping connected pairs."""

    def decode_binary_column(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(b"".join(tile[name].to_pylist()), dtype)

    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    is_target = tile["is_target"].to_numpy()
    band_hashes = (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    registers = decode_binary_column("registers", "<u2").reshape(len(nodes), -1)
    zero_probs = leading_zero_probabilities(sizes)
    unique_shingles, shingle_ids = np.unique(
        decode_binary_column("shingles", "<u8"), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    in_probe = np.zeros(len(unique_shingles), bool)
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)

    edges = []
    for probe in np.flatnonzero(tile["is_seeker"].to_numpy()):
        is_target[probe] = False
        candidates = np.flatnonzero(is_target & (roots != roots[probe]))
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[probe]).any(axis=1)
        ]
        if not len(candidates):
            continue
        estimate, n = estimate_jaccard(
            registers[probe],
            registers[candidates],
            zero_probs[probe],
            zero_probs[candidates],
        )
        tolerance = _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n) + 1 / n
        candidates = candidates[estimate >= threshold - tolerance]

        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[probe] + sizes[candidates] - intersection
        matches = candidates[
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator
        ]

        matched_roots, first_indices = np.unique(roots[matches], return_index=True)
        edges += [
            (nodes[probe], neighbour) for neighbour in nodes[matches[first_indices]]
        ]
        roots[np.isin(roots, matched_roots)] = roots[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})


def _find_similarity_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare each probe node with all members of its candidate group, in bounded-size tiles.

    `members` has distinct (hood, node, root, load, is_seeker) rows, where `hood` identifies the
    group and `is_seeker` marks probes. Probes are hash-partitioned into the group's first blocks
    and other nodes into later ones. A tile pairs a probe block with itself or with a later block.
    """
    block_size = TILE_SHINGLES.get(members.sparkSession)
    block_count_exprs = [
        F.ceil(F.sum(F.col("load") * condition.cast("long")) / block_size).alias(name)
        for name, condition in [
            ("n_first", F.col("is_seeker")),
            ("n_more", ~F.col("is_seeker")),
        ]
    ]
    block_counts = materialize(
        members.groupBy("hood").agg(*block_count_exprs).filter("n_first > 0")
    )
    block_id = F.expr(
        "IF(is_seeker, pmod(xxhash64(node), n_first), n_first + pmod(xxhash64(node), n_more))"
    )
    partner_blocks = F.expr("sequence(0, n_first + IF(is_seeker, n_more, 0) - 1)")
    return (
        join_lookup(members, block_counts, ["hood"])
        .join(shingle_sets, "node")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(partner_blocks))
        .selectExpr(
            "hood",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block <= partner AS is_seeker",
            "block >= partner AS is_target",
            "root",
            *shingle_sets.columns,
        )
        .groupBy("hood", "low", "high")
        .applyInArrow(lambda tile: _verify_tile(tile, threshold), _EDGE_SCHEMA)
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return distinct (hood, node, load) rows of multi-node buckets; `hood` is the bucket leader."""
    load = (F.col("n_shingles") + _SKETCH_COST).alias("load")
    entries = nodes.select("node", load, F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hood"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").select("bucket", "hood"))
    return (
        join_lookup(entries, shared_buckets, ["bucket"])
        .select("hood", "node", "load")
        .distinct()
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(df, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_connected_components(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node ID in its component."""
    members = materialize(_build_candidate_groups(nodes))
    candidates = materialize(
        join_documents(nodes, members.select("node"), ["node"], "left_semi")
    )
    shingle_sets = materialize(_with_shingle_sets(documents, candidates, config))

    is_large = (F.sum("load") > TILE_SHINGLES.get(documents.sparkSession)).alias(
        "is_large"
    )
    members = join_lookup(
        members, materialize(members.groupBy("hood").agg(is_large)), ["hood"]
    )
    first_pass_members = members.withColumns(
        {"root": F.col("node"), "is_seeker": F.expr("node = hood OR NOT is_large")}
    )
    roots = find_component_roots(
        _find_similarity_edges(first_pass_members, shingle_sets, config.threshold)
    )
    if members.filter("is_large").isEmpty():
        return roots

    large_group_members = materialize(
        _with_root(members.filter("is_large AND node != hood"), roots)
    )
    component_loads = large_group_members.groupBy("hood", "root").agg(
        F.sum("load").alias("load")
    )
    largest_components = materialize(
        component_loads.groupBy("hood").agg(F.max_by("root", "load").alias("core"))
    )
    second_pass_members = (
        join_lookup(large_group_members, largest_components, ["hood"])
        .selectExpr("core AS hood", "node", "root", "load", "root != core AS is_seeker")
        .distinct()
    )
    second_pass_edges = _find_similarity_edges(
        materialize(second_pass_members), shingle_sets, config.threshold
    )
    return find_component_roots(
        second_pass_edges.unionByName(roots.withColumnRenamed("root", "neighbour"))
    )


def find_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group (doc_id, text) rows into connected components of near-duplicate texts.

    Each text is represented by its set of `width`-word shingles, after ASCII lowercasing and
    splitting on ASCII whitespace. A shorter text is a single shingle. Every edge is verified on
    the full sets, and a pair exactly at the threshold is missed with a probability of at most
    about 1 in 100,000.

    Returns each row's `doc_id`, row key, `n_shingles`, `component_id` (the group's minimum ID),
    `component_size` and `is_first` (first in its group, ordered by ID and then row key). A null
    or blank text has no shingles and forms a singleton group. IDs may be null (sorted last) or
    duplicated; rows with the same ID and text get identical results.
    """
    spark = documents.sparkSession
    with scratch_scope(spark) as persist_result, short_lived_shuffles(spark):
        sketches = sketch(documents, config).withColumn(
            "row", F.monotonically_increasing_id()
        )
        sketches = materialize(sketches)
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
        duplicate_sets = by_fingerprint.agg(
            F.min("row").alias("node"), F.count("*").alias("n")
        ).filter("n > 1")
        sketches = join_lookup(
            sketches, materialize(duplicate_sets.drop("n")), ["fingerprint"], "left"
        )
        sketches = sketches.withColumn("node", F.coalesce("node", "row"))
        roots = _find_connected_components(
            documents, sketches.filter("node = row AND n_shingles > 0"), config
        )

        doc_columns = ["doc_id", *ROW_KEY, "n_shingles"]
        docs_with_roots = materialize(
            _with_root(sketches.select("row", "node", *doc_columns), roots)
        )
        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY)
        first_key = F.min(sort_key)
        group_stats = docs_with_roots.groupBy("root").agg(
            first_key["doc_id"].alias("first_id"),
            first_key["text_hash"].alias("first_text"),
            F.count("*").alias("size"),
        )
        docs_with_stats = join_lookup(
            docs_with_roots,
            materialize(group_stats.filter("size > 1")),
            ["root"],
            "left",
        )
        return persist_result(
            docs_with_stats.selectExpr(
                *doc_columns,
                "coalesce(first_id, doc_id) AS component_id",
                "coalesce(size, 1) AS component_size",
                "size IS NULL OR (doc_id <=> first_id AND text_hash = first_text) AS is_first",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, the first, per group from `find_duplicate_groups`, with all columns."""
    duplicates = find_duplicate_groups(documents, config).filter("component_size > 1")
    representatives = select_rows_by_key(documents, duplicates.filter("is_first"))
    return drop_rows(documents, duplicates).union(representatives)
