import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, table
from tests.support import assert_matches_sql, assert_rows
from tidewell.llm import jobs, jobs_sql, lexical_index, lexical_search
from tidewell.llm.batches import lengths_to_offsets
from tidewell.llm.lexical_index import Bm25Config, LexicalIndex
from tidewell.llm.lexical_search import Postings, search
from tidewell.runtime import scratch_scope

ITEM_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, items, k, k1_tenths=20, b_percent=50):
    doc_tfs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n = len(doc_tfs)
    total = sum(tf.total() for _, tf in doc_tfs)
    df = Counter(term for _, tf in doc_tfs for term in tf)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(extract_terms(text))

    def score_bm25(terms, tf):
        length_norm = k1_tenths * (
            100 - b_percent + b_percent * tf.total() * n // total
        )
        idfs = {
            term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for term in terms & tf.keys()
        }
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term, idf in idfs.items()
        )

    for item_id, terms in queries.items():
        top_k = sorted(
            (-score_bm25(terms, tf), doc_id is None, doc_id) for doc_id, tf in doc_tfs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def make_postings(impacts):
    """Build one posting list per row of an impact matrix, where -1 marks an absent document."""
    doc_ids = [
        np.argsort(-row, kind="stable")[: np.count_nonzero(row >= 0)] for row in impacts
    ]
    sorted_impacts = np.concatenate([row[ids] for row, ids in zip(impacts, doc_ids)])
    return Postings(
        np.concatenate(doc_ids),
        sorted_impacts,
        lengths_to_offsets(list(map(len, doc_ids))),
        impacts.shape[1],
    )


@settings(deadline=None, max_examples=400)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 90),
    st.integers(1, 9),
    st.integers(1, 25),
)
def test_top_k_docs_ties_and_scores_match_brute_force(
    seed, n_lists, n_docs, k, min_score
):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(-1, 4, (n_lists, n_docs))
    weights = rng.integers(1, 4, n_lists)
    impacts[0, 0] = 1
    scores = weights @ np.maximum(impacts, 0)
    expected = [
        doc
        for doc in np.argsort(-scores, kind="stable")[:k]
        if scores[doc] >= min_score
    ]
    top_k = make_postings(impacts).top(np.arange(n_lists), weights, k, min_score)
    assert (top_k.docs.tolist(), top_k.scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_top_k_terminates_early_once_results_are_final():
    list_ids = np.arange(3)
    weights = np.ones(3, int)
    impacts = np.full((3, 10_000), 5)
    assert make_postings(impacts).top(list_ids, weights, 4).n_read == 12
    assert make_postings(impacts).top(list_ids, weights, 4, floor=16).n_read == 0
    impacts[:, 77] = 900, 900, 1
    top_k = make_postings(impacts).top(list_ids, weights, 1)
    assert (top_k.docs.tolist(), top_k.scores.tolist(), top_k.n_read) == (
        [77],
        [1801],
        10_002,
    )


@pytest.mark.parametrize(
    "shard_bytes, block_bytes, bm25",
    [(8 << 20, 8 << 20, Bm25Config()), (3_000, 20_000, Bm25Config(12, 75))],
)
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(
    spark, monkeypatch, shard_bytes, block_bytes, bm25
):
    monkeypatch.setattr(lexical_index, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    generator = ZipfTextGenerator()
    duplicate = generator.text(20)
    long_text = generator.text(40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A_b-C9 d.é É",
        long_text,
        *(generator.text(n % 60) for n in range(200)),
        *[duplicate] * 100,
    ]
    docs = [
        *zip(range(900, 0, -2), texts),
        (None, duplicate),
        (None, "lone"),
        (7, "twice"),
        (7, "twice"),
        (-5, "twice"),
    ]
    queries = [
        *EDGE_CASE_TEXTS,
        duplicate,
        long_text,
        "absent",
        "c9 B É",
        *(generator.text(n) for n in range(1, 20)),
    ]
    items = [
        *enumerate(queries),
        (None, "lone twice"),
        (99, "ba"),
        (99, "de"),
        (99, "de"),
    ]
    clashing_columns = ["score", "rank", "term", "shard", "weight", "position", "docs"]
    index = LexicalIndex.build(
        table(spark, docs, clashing=[*clashing_columns, "item_id"]), bm25
    )
    hits = search(
        index, table(spark, items, ITEM_SCHEMA, [*clashing_columns, "doc_id"]), 7
    )
    assert_rows(
        hits, brute_force_search(docs, items, 7, bm25.k1_tenths, bm25.b_percent)
    )
    assert (index.lists.filter("term is null").count() > 20) == (shard_bytes == 3_000)


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_empty_input_returns_no_hits(spark, docs, items):
    assert (
        search(
            LexicalIndex.build(table(spark, docs)), table(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_term_in_every_document_has_zero_idf(spark):
    index = LexicalIndex.build(table(spark, [(n, "all") for n in range(600)]))
    assert search(index, table(spark, [(1, "all")], ITEM_SCHEMA)).collect() == []


def test_job_matches_brute_force_and_reference_sql(
    spark, given_dir, texts, corpus_duck
):
    result = jobs.benchmark_search(spark, given_dir)
    items = corpus_duck.execute("SELECT item_id, text FROM benchmark").fetchall()
    assert_rows(result, brute_force_search(texts.items(), items, 50))
    assert_matches_sql(result, corpus_duck, jobs_sql.BEST_DOCUMENTS_PER_ITEM)


@pytest.mark.parametrize("n_docs", [0, 200])
def test_saved_index_can_be_loaded_and_searched(spark, tmp_path, n_docs):
    generator = ZipfTextGenerator()
    path = str(tmp_path / "index")
    docs = [(n, generator.text(n % 50)) for n in range(n_docs)]
    items = [(n, generator.text(n)) for n in range(9)]
    with scratch_scope(spark):
        LexicalIndex.build(table(spark, docs)).save(path)
    hits = search(LexicalIndex.load(spark, path), table(spark, items, ITEM_SCHEMA), 5)
    assert_rows(hits, brute_force_search(docs, items, 5))
