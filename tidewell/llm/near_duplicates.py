"""Near-duplicate document detection using b-bit MinHash (Li and König, 2010).

Documents whose MinHash values match in an LSH band are candidates. The low bits of all MinHash values are packed into
a signature that estimates a candidate pair's similarity. Pairs that may reach the threshold are verified against
their full shingle sets.

Buckets are never expanded into all pairs. Identical shingle sets are deduplicated first. Each document is then compared
with one bucket leader, which connects a group of near duplicates of any size in linear time. Only documents that share
a bucket but remain in different components are compared further, by signature, in tiles of bounded size. Oversized
buckets, caused by common passages, are first pruned of members with too many unique shingles to match any other member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import from_matrix, list_lengths, to_lists, to_matrix
from tidewell.llm import packets
from tidewell.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    map_groups,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_text_batches,
)
from tidewell.llm.corpus import select_id_and_text, exclude_documents
from tidewell.llm.words import Words, distinct_per_text, mix64, hash_shingles
from tidewell.operators.graph.components import EDGES_PER_CHUNK, connected_components
from tidewell.operators.joins import SaltedTable, broadcast_if_small, semi_join
from tidewell.operators.sieves import keep_listed
from tidewell.runtime import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate number of shingles per side of a tile. Each document adds DOCUMENT_WEIGHT as a fixed overhead.
BLOCK_WEIGHT = 2_000_000
DOCUMENT_WEIGHT = 1_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash sketch parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words per
    shingle) is at least ``percent``. With the defaults, a pair exactly at the threshold is missed about once in a
    million, because it shares no band or its estimate is ``margin`` standard errors too low. The false negative rate
    is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    n_minima: int = 256
    bits: int = 4
    n_bands: int = 40
    band_rows: int = 4
    margin: float = 5.0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ValueError(
                "A signature must fill whole 64-bit words with 1, 2, 4 or 8 bits per minimum."
            )
        if self.n_bands * self.band_rows > self.n_minima:
            raise ValueError("The bands need more minima than there are.")

    def sets(self, docs: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each ``text`` as a flat array with per-document offsets."""
        shingle_sets, sizes = [], []
        for batch in slice_text_batches(pa.table(docs).to_batches()):
            words = Words.between_spaces(batch["text"])
            hashes, offsets = distinct_per_text(
                *hash_shingles(words.hashes(), words.counts, self.shingle_words)
            )
            shingle_sets.append(hashes)
            sizes.append(np.diff(offsets))
        return np.concatenate(shingle_sets), lengths_to_offsets(np.concatenate(sizes))

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle count, 128-bit shingle set fingerprint, LSH buckets and packed signature."""
        seeds = mix64(np.arange(self.n_minima))
        for docs in slice_text_batches(batches):
            hashes, offsets = self.sets(docs)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            starts, hashes32 = offsets[nonempty_rows], hashes.astype(np.uint32)
            minima = np.zeros((len(docs), self.n_minima), np.uint64)
            fingerprints = np.zeros((len(docs), 2), np.uint64)
            minima[nonempty_rows] = np.stack(
                [
                    np.minimum.reduceat(hashes32 * multiplier, starts)
                    for multiplier in seeds.astype(np.uint32) | 1
                ],
                1,
            )
            fingerprints[nonempty_rows] = np.stack(
                [np.add.reduceat(terms, starts) for terms in (hashes, mix64(hashes))], 1
            )

            minima = mix64(minima + seeds)
            bands = minima[:, : self.n_bands * self.band_rows].reshape(
                len(docs), self.n_bands, -1
            )
            low_bits = (minima & (1 << self.bits) - 1).reshape(
                len(docs), -1, 64 // self.bits
            )
            signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
                axis=2
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "content": to_binary_array(
                        fingerprints.ravel(), 2 * np.arange(len(docs) + 1)
                    ),
                    "buckets": from_matrix(bands.sum(axis=2).view(np.int64)),
                    "signature": from_matrix(signatures.view(np.int64)),
                }
            )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from two signature matrices, correcting for chance collisions."""
        diff_bits = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = ((1 << 64) - 1) // ((1 << self.bits) - 1)
        return 1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / (
            self.n_minima * (1 - 0.5**self.bits)
        )

    @property
    def cutoff(self) -> float:
        """Minimum estimated similarity for a pair to be verified against its full shingle sets."""
        no_collision_prob = 1 - 0.5**self.bits
        threshold = self.percent / 100
        mismatch_prob = (1 - threshold) * no_collision_prob
        return (
            threshold
            - self.margin
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_minima)
            / no_collision_prob
        )

    def screen(self, tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        """Keep members with a likely match in their tile, listing each pair in the ``partners`` of one of the two.

        Members are compared only if both ``side`` and ``component`` differ. A tile with a non-null ``bucket`` handles
        a pair only if that is the first bucket the two share; otherwise the pair is left to another tile.
        """
        tile_ids, doc_ids, sides, components, sizes = (
            tiles[name].to_numpy()
            for name in ("tile", "doc_id", "side", "component", "n_shingles")
        )
        signatures = to_matrix(tiles["signature"])
        buckets = to_matrix(tiles["buckets"])
        tile_bands = (
            buckets == tiles["bucket"].fill_null(0).to_numpy()[:, None]
        ).argmax(axis=1)
        offsets = find_run_offsets(tile_ids)
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        rows = np.arange(len(tile_ids))
        matches = []
        for distance in count(1):
            rows = rows[rows + distance < tile_ends[rows]]
            candidates = rows[
                (sides[rows] != sides[rows + distance])
                & (components[rows] != components[rows + distance])
            ]
            smaller, larger = np.sort(
                [sizes[candidates], sizes[candidates + distance]], axis=0
            )
            candidates = candidates[100 * smaller >= self.percent * larger]
            candidates = candidates[
                self.estimate(signatures[candidates], signatures[candidates + distance])
                >= self.cutoff
            ]
            candidates = candidates[
                (buckets[candidates] == buckets[candidates + distance]).argmax(axis=1)
                >= tile_bands[candidates]
            ]
            matches.append(
                np.stack([candidates, candidates + distance]).astype(np.int32)
            )
            if not len(rows):
                break
        left_rows, right_rows = np.concatenate(matches, axis=1)
        matched_rows = np.union1d(left_rows, right_rows)
        partners = to_lists(
            doc_ids[right_rows[np.argsort(left_rows)]],
            np.bincount(left_rows, minlength=len(doc_ids))[matched_rows],
        )
        yield pa.record_batch(
            {
                "tile": tile_ids[matched_rows],
                "doc_id": doc_ids[matched_rows],
                "partners": partners,
            }
        )

    def confirm(self, members: pa.Table) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs by exact Jaccard similarity, skipping pairs that are already connected."""
        docs = (
            members.group_by(["doc_id", "text"], use_threads=False)
            .aggregate([])
            .sort_by("doc_id")
        )
        doc_ids, (hashes, offsets) = docs["doc_id"].to_numpy(), self.sets(docs)
        distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        sizes = np.diff(offsets)
        in_current_doc = np.zeros(len(distinct_hashes), bool)
        components, edges = np.arange(len(doc_ids)), []

        def find_nonempty_rows(target_ids: np.ndarray) -> np.ndarray:
            starts = np.searchsorted(doc_ids, target_ids)
            rows = concat_ranges(
                starts, np.searchsorted(doc_ids, target_ids, "right") - starts
            )
            return rows[sizes[rows] > 0]

        candidates = members.select(["doc_id", "partners"]).filter(
            list_lengths(members["partners"]) > 0
        )
        for doc_id, partners in zip(
            candidates["doc_id"].to_numpy(), candidates["partners"]
        ):
            for row in find_nonempty_rows([doc_id]):
                doc_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
                partner_rows = find_nonempty_rows(partners.values.to_numpy())
                partner_rows = partner_rows[components[partner_rows] != components[row]]
                in_current_doc[doc_shingles] = True
                is_shared = in_current_doc[
                    shingle_ids[
                        concat_ranges(offsets[partner_rows], sizes[partner_rows])
                    ]
                ]
                in_current_doc[doc_shingles] = False
                n_shared = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[partner_rows])[:-1],
                    dtype=np.int64,
                )
                for match in partner_rows[
                    100 * n_shared
                    >= self.percent * (sizes[row] + sizes[partner_rows] - n_shared)
                ].tolist():
                    if components[match] != components[row]:
                        components[components == components[match]] = components[row]
                        edges.append((doc_id, doc_ids[match]))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )


def compute_sketches(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``content``, ``buckets`` and ``signature`` for every row."""
    schema = "doc_id long, n_shingles long, content binary, buckets array<long>, signature array<long>"
    return select_id_and_text(docs).mapInArrow(minhash.sketch, schema)


def _find_bucket_members(unique_sketches: DataFrame, n_entries: int) -> SaltedTable:
    """Return the members of buckets of size two or more, each with its ``leader`` (the member with fewest shingles)."""
    entries = unique_sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    rank = F.shiftleft("n_shingles", 32) + F.hash("doc_id")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min_by("doc_id", rank).alias("leader")
    )
    shared_buckets = materialize(buckets.filter("count > 1"))
    members = (
        SaltedTable(entries, n_entries)
        .sized_by(shared_buckets, ["bucket"])
        .join(shared_buckets.drop("count"), ["bucket"])
    )
    materialized_members = SaltedTable.of(members)
    drop_materialized(shared_buckets)
    return materialized_members


def _materialize_candidate_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize the text of documents that share a bucket, so all other documents are read and joined only once."""
    ids, n_ids = materialize_with_count(members.select("doc_id").distinct())
    texts = materialize(keep_listed(select_id_and_text(docs), "doc_id", ids, n_ids))
    drop_materialized(ids)
    return texts


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build a two-member tile pairing each document with its most frequent bucket leader."""
    leader_pairs = (
        members.filter("doc_id != leader")
        .groupBy("doc_id")
        .agg(F.mode("leader", True).alias("leader"))
    )
    tile_members = leader_pairs.select(
        F.col("doc_id").alias("tile"),
        F.explode(F.array("doc_id", "leader")).alias("doc_id"),
    )
    return tile_members.selectExpr(
        "*", "doc_id as side", "doc_id as component", "bigint(null) as bucket"
    )


def _filter_mixed_buckets(labeled_members: SaltedTable) -> DataFrame:
    """Keep members of buckets that span multiple components, and add each bucket's layout columns.

    These are the ``smallest`` shingle count, the ``main`` (largest by weight) component, and the number of blocks
    needed for the main component (``n_main``) and for all others (``n_rest``).
    """
    component_stats = labeled_members.rows.groupBy("bucket", "component").agg(
        F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
        F.min("n_shingles").alias("smallest"),
    )
    layouts = component_stats.groupBy("bucket").agg(
        F.min("smallest").alias("smallest"),
        F.max_by("component", "weight").alias("main"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("n_main"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("n_rest"),
    )
    return labeled_members.join(materialize(layouts.filter("n_rest > 0")), ["bucket"])


def _find_unique_tags(
    keys: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each key's tag (0 if its tags conflict), and the inverse indices of ``keys``."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    unique_tags = np.empty(len(distinct_keys), np.int64)
    unique_tags[inverse] = tags
    unique_tags[inverse[unique_tags[inverse] != tags]] = 0
    return distinct_keys, unique_tags, inverse


def _filter_by_shared_shingles(
    candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the ids of rows that share enough shingles with other components in ``candidates`` to possibly match.

    The shared shingle count is an upper bound on the intersection with any match, and the row's ``smallest`` is a
    lower bound on the size of that match. Together they give an upper bound on the similarity.
    """

    def tag_shingles(block: pa.Table) -> tuple[np.ndarray, ...]:
        hashes, offsets = minhash.sets(block)
        component_tags = mix64(block["component"].to_numpy()).view(np.int64) | 1
        return (
            *_find_unique_tags(
                hashes, component_tags[offsets_to_parent_indices(offsets)]
            ),
            offsets,
        )

    def is_shared(keys: np.ndarray, tags: np.ndarray) -> np.ndarray:
        _, unique_tags, inverse = _find_unique_tags(keys, tags)
        return (unique_tags[inverse] == 0).astype(np.int64)

    def filter_candidates(
        block: pa.Table, lookup_replies: packets.ReplyLookup
    ) -> pa.Table:
        distinct_hashes, _, inverse, offsets = tag_shingles(block)
        n_shared = np.bincount(
            offsets_to_parent_indices(offsets),
            lookup_replies(distinct_hashes)[inverse],
            len(block),
        )
        min_union_size = np.diff(offsets) + np.maximum(
            block["smallest"].to_numpy() - n_shared, 0
        )
        return block.select(["doc_id"]).filter(
            100 * n_shared >= minhash.percent * min_union_size
        )

    blocks = packets.HashBlocks(candidates, packets.count_blocks(candidates, cost=2))
    return blocks.consult(
        lambda block: tag_shingles(block)[:2],
        is_shared,
        filter_candidates,
        "doc_id long",
    )


def _find_unresolved_members(
    members: SaltedTable,
    components: DataFrame,
    texts: DataFrame,
    minhash: MinHashConfig,
) -> DataFrame:
    """Return the members that may still connect different components, with their bucket layout columns."""
    labeled_members = members.rows.join(components, "doc_id", "left").selectExpr(
        "bucket", "doc_id", "n_shingles", "coalesce(component, doc_id) as component"
    )
    is_oversized = F.col("n_rest") > 1
    mixed_members, (n_mixed, n_oversized) = materialize_with_metrics(
        _filter_mixed_buckets(SaltedTable(labeled_members, members.count)),
        n=F.count("*"),
        n_crowded=F.count_if(is_oversized),
    )
    if not n_oversized:
        return mixed_members
    candidates = (
        mixed_members.filter(is_oversized)
        .groupBy("doc_id", "component")
        .agg(F.min("smallest").alias("smallest"))
    )
    candidates = materialize(
        texts.join(broadcast_if_small(candidates, n_oversized), "doc_id")
    )
    viable_members = semi_join(
        mixed_members.filter(is_oversized),
        _filter_by_shared_shingles(candidates, minhash),
        ["doc_id"],
    )
    remaining_members = materialize(
        mixed_members.filter(~is_oversized)
        .union(viable_members)
        .select(labeled_members.columns)
    )
    drop_materialized(mixed_members, candidates)
    return _filter_mixed_buckets(SaltedTable(remaining_members, n_mixed))


def _build_remaining_tiles(unresolved_members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, except pairs where both belong to the main component."""
    blocks = unresolved_members.selectExpr(
        "*",
        "if(component = main, n_rest + pmod(xxhash64(doc_id), n_main), pmod(xxhash64(doc_id), n_rest)) as block",
        "explode(sequence(0, if(component = main, n_rest, n_rest + n_main) - 1)) as other",
    )
    return blocks.selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) as tile",
        "doc_id",
        "if(block = other, doc_id, block) as side",
        "component",
        "bucket",
    )


def _join_documents(tiles: SaltedTable, documents: DataFrame) -> DataFrame:
    """Join ``documents`` to tile members on ``doc_id``, first filtering out documents that are not in any tile."""
    filtered_docs = keep_listed(
        documents, "doc_id", tiles.rows.select("doc_id").distinct(), tiles.count
    )
    return tiles.join(filtered_docs, ["doc_id"])


def _verify_candidate_pairs(
    tiles: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHashConfig,
) -> tuple[DataFrame, int]:
    """Screen tiles by signature, verify likely matches on their text, and return confirmed edges and their count."""
    materialized_tiles = SaltedTable.of(tiles)
    with_signatures = _join_documents(
        materialized_tiles, unique_sketches.drop("content")
    )
    candidates = SaltedTable.of(
        map_groups(
            with_signatures,
            "tile",
            minhash.screen,
            "tile long, doc_id long, partners array<long>",
        )
    )
    with_texts = _join_documents(candidates, texts)
    edges_and_count = materialize_with_count(
        map_groups(with_texts, "tile", minhash.confirm, "src long, dst long")
    )
    drop_materialized(materialized_tiles.rows, candidates.rows)
    return edges_and_count


def _find_components(edges: DataFrame, n_edges: int) -> DataFrame:
    components = connected_components(edges.coalesce(n_edges // EDGES_PER_CHUNK + 1))
    return materialize(components.select(F.col("id").alias("doc_id"), "component"))


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and that document is marked ``kept``. Text is
    tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single shingle.
    A text that is null or has no words has no shingles and is never linked. Rows with a null id are never linked and
    are always kept. Duplicate rows get the same result, long texts are not truncated, and empty input returns no rows.

    Rows with the same id but different text each have their own shingle count. Any such row that exactly duplicates a
    document with a smaller id joins that document's component. The others are treated as one document, which can be
    linked through any of its texts.
    """
    sketches = SaltedTable.of(compute_sketches(docs, minhash))
    is_linkable = F.expr("n_shingles > 0 and doc_id is not null")
    unique_sketches = materialize(
        sketches.rows.filter(is_linkable)
        .groupBy("content", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in ("buckets", "signature")),
        )
    )
    members = _find_bucket_members(unique_sketches, sketches.count * minhash.n_bands)
    texts = _materialize_candidate_texts(members.rows, docs)

    edges, n_edges = _verify_candidate_pairs(
        _build_leader_tiles(members.rows), unique_sketches, texts, minhash
    )
    components = _find_components(edges, n_edges)
    unresolved_members = _find_unresolved_members(members, components, texts, minhash)
    extra_edges, n_extra_edges = _verify_candidate_pairs(
        _build_remaining_tiles(unresolved_members), unique_sketches, texts, minhash
    )
    if n_extra_edges:
        components = _find_components(edges.union(extra_edges), n_edges + n_extra_edges)
    drop_materialized(members.rows, texts, edges, extra_edges)

    groups = unique_sketches.join(components, "doc_id", "left").selectExpr(
        "content", "coalesce(component, doc_id) as first"
    )
    component = F.when(is_linkable, F.col("first")).otherwise(F.col("doc_id"))
    return sketches.join(groups, ["content"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep only the rows of the document with the smallest id in each near-duplicate group, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, minhash).filter("not kept")
    )
