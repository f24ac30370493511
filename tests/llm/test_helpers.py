from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tidewell.llm import batches, packets
from tidewell.llm.words import Words, distinct_per_text, hash_shingles

TEXTS = st.lists(st.text("aAbé\x00  \t\n\x0b", max_size=60), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in plain.split_lowercase_words(text)]
    assert words.counts.tolist() == [len(plain.words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    words = Words.between_spaces(pa.array(texts))
    hashes, offsets = distinct_per_text(*hash_shingles(words.hashes(), words.counts, 5))
    assert np.diff(offsets).tolist() == [len(plain.shingles(text)) for text in texts]
    assert len(set(hashes)) == len(set().union(*map(plain.shingles, texts)))


def test_rebatch_by_key_limits_chunk_size_without_splitting_groups(monkeypatch):
    monkeypatch.setattr(batches, "GROUP_CHUNK_BYTES", 40)
    keys = np.repeat(np.arange(30), [1, 2, 25] * 10)
    chunks = [
        chunk["key"].to_pylist()
        for chunk in batches.rebatch_by_key(
            pa.table({"key": keys}).to_batches(7), "key"
        )
    ]
    assert sum(chunks, []) == keys.tolist() and max(map(len, chunks)) <= 30
    assert set(Counter(key for chunk in chunks for key in set(chunk)).values()) == {1}


def test_hash_blocks_receive_global_counts_and_lookup_matches_per_key(spark):
    def count_keys(block):
        return np.unique(block["key"].to_numpy(), return_counts=True)

    def aggregate_counts(keys, counts, lookup):
        return np.array(
            [
                counts[keys == key].sum() + 1_000 * (key in lookup["key"].to_pylist())
                for key in keys
            ]
        )

    def append_responses(block, get_responses):
        keys, inverse_indices = np.unique(block["key"].to_numpy(), return_inverse=True)
        return block.select(["key"]).append_column(
            "heard", pa.array(get_responses(keys)[inverse_indices])
        )

    df = spark.range(300).selectExpr(
        "(id % 30 - 15) * 300000000000000000 as key", "string(id) as text"
    )
    result_df = packets.HashBlocks(df, 7).consult(
        count_keys,
        aggregate_counts,
        append_responses,
        "key long, heard long",
        df.filter("key < 0"),
    )
    assert Counter((row.key < 0, row.heard) for row in result_df.collect()) == {
        (True, 1_010): 150,
        (False, 10): 150,
    }
