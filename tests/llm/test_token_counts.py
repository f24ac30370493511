import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, table
from tests.support import assert_columns, assert_rows
from tidewell.llm import jobs, token_counts
from tidewell.llm.token_counts import (
    longest_prefix_within,
    tokens_in_prefix,
    truncate,
    with_prefix_counts,
)

FRAGMENTS = [*" ▁\n\r;aeé中😀1", " " * 9, "th", "ing", "tion", "international", "<s>"]


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(model_path):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model_path):
    return token_counts._PrefixCounter(Path(model_path).read_bytes())


def test_token_counts_job_matches_tokenizer(spark, given_dir, texts, count):
    result = jobs.token_counts(spark, given_dir)
    assert_columns(
        result,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint",
    )
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row[1:4] == (len(text.encode()), count(text), count(text) > 4096)
        assert count(text[: row.fitting_chars]) <= 4096
        assert (
            row.fitting_chars == len(text)
            or count(text[: row.fitting_chars + 1]) > 4096
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map("".join)
)
def test_prefix_counts_match_tokenizing_each_prefix(counter, count, text):
    expected = [count(text[:n]) for n in range(len(text) + 1)]
    for n_copies in (1, token_counts.FEW_SEGMENTS + 1):
        assert (
            counter.prefix_counts([text] * n_copies).to_pylist()
            == [expected] * n_copies
        )


def test_long_segments_fall_back_to_sequential_processing(monkeypatch, counter, count):
    batch_sizes, original_steps = [], counter._steps
    monkeypatch.setattr(
        counter,
        "_steps",
        lambda keys: batch_sizes.append(len(keys)) or original_steps(keys),
    )
    texts = ["a" * 200_000, "thing" * 10_000, ZipfTextGenerator().text(500)]
    assert [counts[-1].as_py() for counts in counter.prefix_counts(texts)] == list(
        map(count, texts)
    )
    assert 0 < len(batch_sizes) < 20


def test_cache_overflow_does_not_change_counts(monkeypatch, model_path, count):
    monkeypatch.setattr(token_counts, "MEMO_BITS", 6)
    monkeypatch.setattr(token_counts, "MAX_FRONTIERS", 20)
    monkeypatch.setattr(token_counts, "FEW_SEGMENTS", 0)
    text = ZipfTextGenerator().text(300)
    prefix_counter = token_counts._PrefixCounter(Path(model_path).read_bytes())
    assert (
        prefix_counter.prefix_counts([text])[0][-1].as_py() == count(text)
        and len(prefix_counter.frontiers) < 80
    )


def test_token_budget_queries_use_precomputed_counts(spark, model_path, count):
    text = "An international conversation 😀 ends"
    counts = [count(text[:n]) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = with_prefix_counts(table(spark, [(1, text)]), model_path).cache()
    expected_lengths = [
        max(n for n, n_tokens in enumerate(counts) if n_tokens <= budget)
        for budget in range(9)
    ]
    assert (
        list(counts_df.select(*map(longest_prefix_within, range(9))).first())
        == expected_lengths
    )
    assert list(counts_df.select(*map(tokens_in_prefix, (0, 10, 999))).first()) == [
        0,
        counts[10],
        counts[-1],
    ]
    assert_rows(truncate(counts_df, 2), [(1, "An international", counts[:17])])


def test_edge_case_rows_and_empty_table(spark, model_path, count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, ZipfTextGenerator().text(50_000)]),
        (None, "a"),
        (1, ""),
    ]
    counts_df = with_prefix_counts(
        table(spark, rows, clashing=["prefix_tokens"]), model_path
    )
    assert_rows(
        counts_df.select("doc_id", tokens_in_prefix()),
        [(doc_id, count(text)) for doc_id, text in rows],
    )
    assert_rows(with_prefix_counts(table(spark, []), model_path), [])
