"""Clustering of exact and near-duplicate documents, as defined by `SimilarityConfig`.

1. Texts with identical word sequences collapse into one node, so exact duplicates add no more work.
2. Nodes that share an Order MinHash band key form an LSH bucket. Each member is compared only with
   the bucket's pivot, its most central node. This connects a group of any size in linear time.
3. If a bucket still spans several components, an exact search finds the edges between them. A text
   shares one of its rarest shingles with each of its near duplicates, so it is compared only with
   texts containing those (prefix filtering). Most texts that only quote a common passage have no
   such candidates.
4. The clusters are the connected components of the verified edges.

Bucket sizes are not capped and candidate pairs are never materialized. Comparisons run in tiles of
bounded size, which skip already connected texts and emit only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gridhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    rebatch_by_size,
)
from gridhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_EXPRS,
    ROW_ID,
    TEXT,
    exclude_documents,
)
from gridhouse.llm.order_minhash import (
    SimilarityConfig,
    with_occurrence_index,
    hash_words,
)
from gridhouse.operators.graph import find_component_roots
from gridhouse.operators.joins import semi_join_keys, splittable_join
from gridhouse.operators.relational import aggregate, first_per_key, observe
from gridhouse.operators.scratch import (
    intermediates,
    materialize,
    materialize_and_count,
)

# Each side of a tile holds about one task's share of all shingles, clamped to these bounds.
TILE_SHINGLES = 250_000
MIN_TILE_SHINGLES = 10_000

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_EDGE_BATCH_SIZE = 10_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `is_duplicate` for each document.

    `class_id` is the id of the cluster's canonical document, the one with the smallest id (nulls
    last); the others are duplicates. Case, whitespace and ASCII punctuation are ignored. A text
    shorter than one shingle matches only the same word sequence, and a text without words matches
    only identical text. See the `documents` module for edge cases.
    """
    return _compute_clusters(docs, config).select("doc_id", "class_id", "is_duplicate")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the canonical document of each cluster, exactly once even if its row is repeated."""
    key_counts = aggregate(
        _compute_clusters(docs, config), [*DOC_KEY, "is_duplicate"], rows="count(*)"
    )
    duplicate_keys, num_repeated = materialize_and_count(
        key_counts.where("is_duplicate OR rows > 1"), "surplus", "NOT is_duplicate"
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    if not num_repeated:
        return unique_docs
    keyed = docs.selectExpr("struct(*) AS document", *DOC_KEY_EXPRS)
    repeated = semi_join_keys(
        keyed, duplicate_keys.where("NOT is_duplicate").select(*DOC_KEY), num_repeated
    )
    return unique_docs.union(
        first_per_key(repeated, DOC_KEY, ["to_json(document)"]).select("document.*")
    )


def _compute_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with intermediates(docs.sparkSession) as materialize_result:
        sketches = materialize(_compute_sketches(docs, config), "sketches")
        node_ids = aggregate(sketches, _DIGEST_COLUMNS, node="min(row)")
        doc_nodes = materialize(
            splittable_join(sketches, node_ids, _DIGEST_COLUMNS), "nodes"
        )
        roots = find_component_roots(
            _find_duplicate_edges(docs, doc_nodes.where("row = node"), config)
        )
        doc_roots = splittable_join(doc_nodes, roots, ["node"], "left").selectExpr(
            "doc_id",
            *DOC_KEY,
            "nvl(root, node) AS root",
            "struct(doc_id IS NULL AS nameless, doc_id, text_hash) AS seniority",
        )
        canonical_docs = aggregate(doc_roots, ["root"], eldest="min(seniority)")
        clusters = splittable_join(doc_roots, canonical_docs, ["root"]).selectExpr(
            "doc_id",
            *DOC_KEY,
            "eldest.doc_id AS class_id",
            "seniority != eldest AS is_duplicate",
        )
        return materialize_result(clusters, "classes")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the word digest, shingle count (`size`) and LSH `buckets` for each `row`."""

    def sketch_batch(texts: pa.Array) -> Columns:
        word_hashes = hash_words(texts)
        contents = (
            w.tobytes() or t.as_py().encode() for w, t in zip(word_hashes, texts)
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, contents)), np.int64
        )
        return {
            "digest_high": digests[::2],
            "digest_low": digests[1::2],
            "size": [max(1, len(words) - config.width + 1) for words in word_hashes],
            "buckets": [
                config.sketch(words) if len(words) else None for words in word_hashes
            ],
        }

    texts = docs.selectExpr("doc_id", *DOC_KEY_EXPRS, f"{TEXT} AS text")
    added_schema = (
        "digest_high bigint, digest_low bigint, size bigint, buckets array<bigint>"
    )
    return map_texts(texts, sketch_batch, added_schema).selectExpr(
        "*", f"{ROW_ID} AS row"
    )


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) connecting all near duplicates that share a bucket."""
    entries = nodes.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes = aggregate(entries, ["bucket"], crowd="count(*)").where("crowd > 1")
    members = materialize(splittable_join(entries, bucket_sizes, ["bucket"]), "members")
    # Rank by total bucket size: a group's original text is in the largest bucket of every band.
    centrality = aggregate(
        members, ["node"], centrality="struct(sum(crowd) AS company, node)"
    )
    candidates, num_candidates = materialize_and_count(
        centrality.join(nodes.select("node", "size", *DOC_KEY), "node"), "candidates"
    )
    words = materialize(
        _hash_candidate_words(docs, candidates, num_candidates), "words"
    )

    ranked = members.join(candidates, "node")
    pivots = aggregate(ranked, ["bucket"], pivot="max(struct(centrality, size))")
    sides_expr = (
        "inline(array(struct(node, size, false AS probe),"
        " struct(pivot.centrality.node AS node, pivot.size AS size, true AS probe)))"
    )
    pivot_groups = (
        splittable_join(ranked, pivots, ["bucket"])
        .where("node != pivot.centrality.node")
        .selectExpr("pivot.centrality.node AS group", sides_expr)
        .distinct()
        .selectExpr("*", "node AS part")
    )
    pivot_edges = materialize(_verify_candidates(pivot_groups, words, config), "links")

    pivot_centrality = candidates.selectExpr("node AS a", "centrality")
    best_pivots = aggregate(
        splittable_join(pivot_edges, pivot_centrality, ["a"]),
        ["b"],
        part="max(centrality).node",
    )
    components = candidates.join(
        best_pivots.withColumnRenamed("b", "node"), "node", "left"
    )
    components = components.selectExpr("node", "size", "nvl(part, node) AS part")
    bucket_components = members.where("crowd > 2").join(components, "node")
    split_buckets = aggregate(
        bucket_components, ["bucket"], divided="min(part) != max(part)"
    ).where("divided")
    unresolved = (
        splittable_join(bucket_components, split_buckets, ["bucket"])
        .select(components.columns)
        .distinct()
    )
    unresolved = materialize(unresolved.join(words, "node"), "unsettled")
    return pivot_edges.union(
        _verify_candidates(_prefix_filter_groups(unresolved, config), words, config)
    )


def _hash_candidate_words(
    docs: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Re-read and hash each candidate node's `words`, to avoid storing them for every document."""
    texts = docs.selectExpr(*DOC_KEY_EXPRS, f"{TEXT} AS text")
    hashed = map_texts(
        semi_join_keys(texts, candidates.select(*DOC_KEY), count),
        lambda batch: {"words": [words.tobytes() for words in hash_words(batch)]},
        "words binary",
    )
    deduplicated = first_per_key(hashed, DOC_KEY, ["length(words)"])
    return deduplicated.join(candidates, list(DOC_KEY)).select("node", "words")


def _prefix_filter_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group texts by prefix filtering, so near duplicates in different components share a group.

    With shingles ordered by document frequency, the first one that two near duplicates share is
    followed by all their other matches in both texts. Groups are keyed by the smallest node that
    contains a shingle, so a shared passage yields one group rather than one per shingle. Members of
    a group's largest component need not be compared with each other, so only the rest are probes.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "words"):
            row_shingles = [
                with_occurrence_index(_shingles_from_bytes(w, config))
                for w in batch["words"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(row_shingles)),
                [len(shingles) for shingles in row_shingles],
            )
            passthrough_columns = {
                name: batch[name].take(row_indices) for name in ("node", "part")
            }
            yield {
                **passthrough_columns,
                "shingle": np.concatenate(row_shingles).view(np.int64),
            }

    repartitioned = texts.repartition(_num_partitions(texts), "node")
    node_shingles = map_batches(
        repartitioned, explode_shingles, "node bigint, part bigint, shingle bigint"
    )
    shared_shingles = aggregate(
        node_shingles,
        ["shingle"],
        holders="count(*)",
        group="IF(min(part) = max(part), NULL, min(node))",
    ).where("holders > 1")
    remaining_expr = "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle) AS remaining"
    with_doc_freqs = splittable_join(
        node_shingles.drop("part"), shared_shingles.hint("shuffle_hash"), ["shingle"]
    )
    overlap_bounds = aggregate(
        with_doc_freqs.selectExpr("node", "group", remaining_expr).where(
            "group IS NOT NULL"
        ),
        ["node", "group"],
        remaining="max(remaining)",
    )
    members = overlap_bounds.join(texts.drop("words"), "node")
    members = members.where(f"remaining >= {config.matches_needed('size')}")
    members = materialize(members.drop("remaining"), "prefixes")
    sizes = aggregate(members, ["group", "part"], members="count(*)")
    group_stats = aggregate(
        sizes, ["group"], parts="count(*)", main="max(struct(members, part)).part"
    )
    sides_expr = "explode(IF(part = main, array(false), array(false, true))) AS probe"
    return splittable_join(
        members, group_stats.where("parts > 1"), ["group"]
    ).selectExpr("group", "node", "size", "part", sides_expr)


def _verify_candidates(
    members: DataFrame, words: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from each group's probes `a` to matching targets `b` not already connected.

    `members` has the columns `group`, `node`, `size`, `probe` and `part` (the known component).
    """
    members, observation = observe(members, shingles="nvl(sum(size), 0)")
    members = materialize(members, "groups")
    shingles_per_task = observation.get["shingles"] // _num_partitions(members)
    tile_size = min(max(shingles_per_task, MIN_TILE_SHINGLES), TILE_SHINGLES)
    block_counts = aggregate(
        members,
        ["group"],
        across=f"least(count_if(probe), ceil(sum(IF(probe, size, 0)) / {tile_size}))",
        down=f"least(count_if(NOT probe), ceil(sum(IF(probe, 0, size)) / {tile_size}))",
    )
    replicated = splittable_join(members, block_counts, ["group"]).selectExpr(
        "*",
        "pmod(xxhash64(node), IF(probe, across, down)) AS own",
        "explode(sequence(0, IF(probe, down, across) - 1)) AS other",
    )
    tile_expr = "xxhash64(group, IF(probe, own, other), IF(probe, other, own)) AS tile"
    tiles = splittable_join(
        replicated.selectExpr(tile_expr, "node", "part", "probe"), words, ["node"]
    )

    def verify_tiles(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in rebatch_by_size(batches, "words")
            for row in batch.to_pylist()
        )
        rows_by_tile = (list(tile) for _, tile in groupby(rows, itemgetter("tile")))
        edges = (
            edge for tile in rows_by_tile for edge in _find_tile_edges(tile, config)
        )
        while edge_batch := list(islice(edges, _EDGE_BATCH_SIZE)):
            yield dict(zip("ab", zip(*edge_batch)))

    sorted_tiles = tiles.repartition(
        _num_partitions(tiles), "tile"
    ).sortWithinPartitions("tile", "node")
    return map_batches(sorted_tiles, verify_tiles, "a bigint, b bigint")


def _find_tile_edges(
    tile: Sequence[dict], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield matching (probe, target) pairs, checking only unconnected ones with enough overlap."""
    targets = [row for row in tile if not row["probe"]]
    if not targets:
        return
    rows = [*targets, *(row for row in tile if row["probe"])]
    shingles = [_shingles_from_bytes(row["words"], config) for row in rows]
    sizes = np.array([len(s) for s in shingles])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    codes, uniques = pd.factorize(
        np.concatenate([with_occurrence_index(s) for s in shingles])
    )
    components = np.array([row["part"] for row in rows])
    num_targets = len(targets)
    for probe in range(num_targets, len(rows)):
        in_probe = np.zeros(len(uniques), bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        overlap = np.add.reduceat(
            in_probe[codes[: offsets[num_targets]]],
            offsets[:num_targets],
            dtype=np.int32,
        )
        min_overlap = (
            config.threshold * np.maximum(sizes[:num_targets], sizes[probe]) - 1e-9
        )
        for target in np.flatnonzero(overlap >= min_overlap):
            if components[target] != components[probe] and config.holds(
                shingles[probe], shingles[target]
            ):
                components[components == components[target]] = components[probe]
                yield rows[probe]["node"], rows[target]["node"]


def _shingles_from_bytes(words: bytes, config: SimilarityConfig) -> np.ndarray:
    return config.shingles(np.frombuffer(words, np.uint32))


def _num_partitions(rows: DataFrame) -> int:
    """Return an explicit partition count for CPU-heavy stages, which Spark would over-coalesce."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
