"""Exact top-k search with no random access (NRA; Fagin, Lotem and Naor, 2003).

The posting lists of a query's terms are scanned together in descending impact order. A document's partial score is a
lower bound on its final score. Adding the next unread impact of every list in which it has not yet appeared gives an
upper bound. A candidate is pruned once k others are guaranteed to outrank it, and the scan stops when the bounds of
all remaining candidates converge. Each index shard is searched this way, and the per-shard results are merged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.batches import (
    to_byte_buffer,
    broadcast_lazy,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_text_batches,
    rebatch_by_key,
)
from tidewell.llm.lexical_index import DOC_NUMBER, IMPACT, LexicalIndex, split_terms
from tidewell.operators.joins import SaltedTable, append
from tidewell.operators.ordering import top_per_group
from tidewell.runtime import drop_materialized, materialize, materialize_with_metrics

# Approximate size of each broadcast query block, and the per-term overhead used to estimate it.
BLOCK_BYTES, TERM_BYTES = 8 << 20, 32
# The number of postings read per list grows by this factor each round.
READ_GROWTH_FACTOR = 3

HIT_SCHEMA = "item_id long, doc_id long, score long"


class TopKResult(NamedTuple):
    """Shard-local document indices in rank order, their exact scores, and the number of postings read."""

    docs: np.ndarray
    scores: np.ndarray
    n_read: int


@dataclass(frozen=True)
class Postings:
    """Concatenated posting lists of ``docs`` and descending ``impacts``; list ``i`` spans ``bounds[i]:bounds[i+1]``."""

    docs: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    n_docs: int

    def top(
        self, lists: np.ndarray, weights: np.ndarray, k: int, floor: int = 1
    ) -> TopKResult:
        """Return the top ``k`` documents by weighted impact, scoring at least ``floor``; ties go to the lower index."""
        cursors = self.bounds[lists]
        ends = self.bounds[lists + 1]
        read_size = k
        lower = np.zeros(self.n_docs, np.int64)
        is_candidate = np.ones(self.n_docs, bool)
        seen_docs = seen_lists = np.empty(0, int)
        while True:
            next_impacts = (
                weights * self.impacts.take(cursors, mode="clip") * (cursors < ends)
            )
            upper = lower + next_impacts.sum()
            np.subtract.at(upper, seen_docs, next_impacts[seen_lists])
            top_docs = _prune_candidates(is_candidate, lower, upper, k, floor)
            if np.array_equal(lower[is_candidate], upper[is_candidate]):
                return TopKResult(
                    top_docs, lower[top_docs], int((cursors - self.bounds[lists]).sum())
                )

            keep_mask = is_candidate[seen_docs]
            seen_docs = seen_docs[keep_mask]
            seen_lists = seen_lists[keep_mask]
            has_unseen_candidates = np.bincount(
                seen_lists, minlength=len(lists)
            ) < np.count_nonzero(is_candidate)
            lengths = np.minimum(ends - cursors, read_size) * has_unseen_candidates
            positions = concat_ranges(cursors, lengths)
            list_indices = np.repeat(np.arange(len(lists)), lengths)
            keep_indices = np.flatnonzero(is_candidate.take(self.docs.take(positions)))
            positions = positions[keep_indices]
            list_indices = list_indices[keep_indices]
            docs = self.docs[positions].astype(int)
            np.add.at(lower, docs, weights[list_indices] * self.impacts[positions])
            seen_docs = np.concatenate([seen_docs, docs])
            seen_lists = np.concatenate([seen_lists, list_indices])
            cursors = cursors + lengths
            read_size = read_size * READ_GROWTH_FACTOR


def _prune_candidates(
    is_candidate: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int, floor: int
) -> np.ndarray:
    """Prune, in place, candidates that cannot reach ``floor`` or the top k; return the current top k in rank order."""
    is_candidate &= upper >= floor
    top_docs = np.flatnonzero(is_candidate)
    if len(top_docs) > k:
        top_docs = top_docs[lower[top_docs] >= np.partition(lower[top_docs], -k)[-k]]
    top_docs = top_docs[np.argsort(-lower[top_docs], kind="stable")[:k]]
    if len(top_docs) == k:
        kth_doc = top_docs[-1]
        is_candidate[:kth_doc] &= upper[:kth_doc] >= lower[kth_doc]
        is_candidate[kth_doc + 1 :] &= upper[kth_doc + 1 :] > lower[kth_doc]
    return top_docs


@dataclass(frozen=True)
class _Queries:
    """A block of queries; the ``terms`` and ``weights`` of query ``i`` span ``bounds[i]:bounds[i+1]``."""

    item_ids: pa.Array
    terms: pa.Array
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Queries":
        item_ids, terms, weights = (
            column.combine_chunks() for column in rows.sort_by("item_id").columns
        )
        offsets = find_run_offsets(pc.rank(item_ids, tiebreaker="dense").to_numpy())
        return cls(item_ids.take(offsets[:-1]), terms, weights.to_numpy(), offsets)

    def search(self, shard: pa.Table, best_scores: np.ndarray) -> pa.RecordBatch:
        """Return a shard's hits and update ``best_scores`` in place.

        ``best_scores`` holds each query's top k scores so far in ascending order; the lowest is its pruning threshold.
        """
        doc_ids = pc.list_flatten(shard["doc_ids"]).combine_chunks()
        rows = shard.filter(shard["term"].is_valid())
        (docs, offsets), (impacts, _) = to_byte_buffer(rows["docs"]), to_byte_buffer(
            rows["impacts"]
        )
        postings = Postings(
            docs.view(DOC_NUMBER),
            impacts.view(IMPACT),
            offsets // DOC_NUMBER().itemsize,
            len(doc_ids),
        )
        list_indices = (
            pc.index_in(self.terms, rows["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        k = best_scores.shape[1]
        hits = [np.empty((3, 0), np.int64)]
        for query_idx, (start, end) in enumerate(pairwise(self.bounds)):
            if len(matched := start + np.flatnonzero(list_indices[start:end] >= 0)):
                top_k = postings.top(
                    list_indices[matched],
                    self.weights[matched],
                    k,
                    max(best_scores[query_idx, 0], 1),
                )
                best_scores[query_idx] = np.sort(
                    np.r_[best_scores[query_idx], top_k.scores]
                )[-k:]
                hits.append(
                    np.array(
                        [np.full_like(top_k.docs, query_idx), top_k.docs, top_k.scores]
                    )
                )
        query_idx, doc_idx, scores = np.hstack(hits)
        return pa.record_batch(
            {
                "item_id": self.item_ids.take(query_idx),
                "doc_id": doc_ids.take(doc_idx),
                "score": scores,
            }
        )


def _search_shards(
    block: Callable[[], _Queries], k: int, lists: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = block()
    best_scores = np.zeros((len(queries.item_ids), k), np.int64)
    for shards in rebatch_by_key(lists, "shard"):
        for start, end in pairwise(find_run_offsets(shards["shard"].to_numpy())):
            yield queries.search(shards.slice(start, end - start), best_scores)


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items in slice_text_batches(batches):
        terms, offsets = split_terms(items["text"])
        yield pa.record_batch(
            {
                "item_id": items["item_id"].take(offsets_to_parent_indices(offsets)),
                "term": terms,
            }
        )


def _search_query_block(index: LexicalIndex, block: DataFrame, k: int) -> DataFrame:
    """Search one block of weighted query terms; only the posting lists of those terms are shuffled, by shard."""
    rows = block.select("item_id", "term", "weight").toArrow()
    get_queries = broadcast_lazy(block.sparkSession, partial(_Queries.of, rows))
    query_terms = F.broadcast(
        block.select("term", F.lit(True).alias("is_wanted")).distinct()
    )
    postings = (
        index.lists.join(query_terms, "term", "left")
        .filter("is_wanted or term is null")
        .drop("is_wanted", "n_docs")
    )
    by_shard = postings.repartition("shard").sortWithinPartitions("shard")
    hits = by_shard.mapInArrow(partial(_search_shards, get_queries, k), HIT_SCHEMA)
    ranked = top_per_group(
        hits, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )
    return materialize(
        ranked.selectExpr("item_id", "position as rank", "doc_id", "score")
    )


def search(index: LexicalIndex, items: DataFrame, k: int = 10) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and the exact ``score`` of each item's top ``k`` documents.

    Each item's query is the distinct terms of its full ``text``, without truncation. Rows with the same ``item_id``,
    including null, form one query. Only positive scores are returned, so an item may get fewer than ``k`` rows, and
    none if its text is null or empty or either table is empty. Ties are broken by ascending ``doc_id``, nulls last.
    """
    texts = items.select(
        F.col("item_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    query_terms = SaltedTable.of(
        texts.mapInArrow(_extract_query_terms, "item_id long, term string").distinct()
    )
    weights = index.weights(query_terms.rows.select("term").distinct()).filter(
        "weight > 0"
    )
    size_expr = F.sum(F.octet_length("term") + TERM_BYTES) + 8 * k * F.count_distinct(
        "item_id"
    )
    weighted_terms, (n_bytes,) = materialize_with_metrics(
        query_terms.join(weights, ["term"]), n_bytes=size_expr
    )
    n_blocks = (n_bytes or 0) // BLOCK_BYTES + 1
    block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    hits = append(
        [
            _search_query_block(index, weighted_terms.filter(block_id == i), k)
            for i in range(n_blocks)
        ]
    )
    drop_materialized(query_terms.rows, weighted_terms)
    return hits
