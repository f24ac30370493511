from itertools import combinations

import pytest

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, collect_by_id, table
from tests.support import assert_rows, read_rows
from tidewell.llm import decontamination, jobs
from tidewell.llm.decontamination import (
    OverlapConfig,
    benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
    find_unsearchable_items,
)

ITEM_SCHEMA = "item_id bigint, text string"


def test_benchmark_leaks_matches_brute_force_reference(spark, given_dir, texts):
    items = {
        row["item_id"]: row["text"]
        for row in read_rows(f"{given_dir}/benchmark.parquet")
    }
    expected = sorted(
        plain.find_benchmark_overlaps(texts, items), key=lambda row: (row[3], -row[1])
    )
    actual = collect_by_id(jobs.benchmark_leaks(spark, given_dir))
    flagged = {
        doc_id: (row.item_id, row.matched_words)
        for doc_id, row in actual.items()
        if row.contaminated
    }
    assert actual.keys() == texts.keys() and flagged
    assert flagged == {
        doc_id: (item_id, n_matched) for doc_id, item_id, _, n_matched, *_ in expected
    }


@pytest.mark.parametrize(
    "n_words, masks",
    [
        (16, OverlapConfig.masks),
        *((n, OverlapConfig.short_masks) for n in range(8, 15)),
    ],
)
def test_seed_masks_tolerate_all_allowed_substitution_patterns(n_words, masks):
    shifted_masks = [
        int(mask[::-1], 2) << shift
        for mask in masks
        for shift in range(n_words - len(mask) + 1)
    ]
    for edited_positions in combinations(range(n_words), n_words // 4):
        assert any(
            not seed & sum(1 << position for position in edited_positions)
            for seed in shifted_masks
        )


def test_matches_short_item_with_up_to_25_percent_of_words_substituted(spark):
    generator = ZipfTextGenerator()
    item = generator.text(12)
    docs = table(
        spark, [(n, f"before {generator.edit(item, n)} after") for n in range(6)]
    )
    overlaps_df = benchmark_overlaps(docs, table(spark, [(1, item)], ITEM_SCHEMA))
    assert_rows(
        overlaps_df.select("doc_id", "matched_words"), [(n, 12 - n) for n in range(4)]
    )


def test_sharded_search_handles_substitutions_fragments_short_and_repetitive_items(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 1_000)
    monkeypatch.setattr(decontamination, "HITS_PER_STEP", 500)
    generator = ZipfTextGenerator()
    items = dict(
        enumerate(
            [
                *(generator.text(n) for n in (5, 8, 11, 13, 16, 40, 40)),
                "la " * 30,
                None,
                "",
            ]
        )
    )
    nonempty_items = [text for text in items.values() if text]
    rows = [
        *(
            f"{generator.text(i % 9)} {generator.edit(text, i % 6)} {generator.text(i % 4)}"
            for text in nonempty_items
            for i in range(24)
        ),
        *(generator.edit(items[5], n) for n in range(6, 30)),
        *(" ".join(items[6].split()[3 : 3 + n]) for n in (11, 12)),
        *[
            items[6].upper().replace(" ", "!!\n"),
            "la " * 300,
            f"{generator.text(30_000)} {items[5]}",
        ],
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(enumerate(rows))
    docs = table(spark, texts.items(), clashing=["item_id"])
    benchmark = table(spark, [*items.items()] * 2, ITEM_SCHEMA, clashing=["doc_id"])
    assert_rows(
        benchmark_overlaps(docs, benchmark), plain.find_benchmark_overlaps(texts, items)
    )


def test_requires_full_match_for_long_items_with_few_words_and_reports_unsearchable_items(
    spark,
):
    # These questions are synthetic test data.
    phrase = "Which photosynthetic organisms inhabit glaciers?"
    unspaced = "".join(map(chr, range(0x4E00, 0x4E28)))
    benchmark = table(
        spark, [(1, phrase), (2, unspaced), (3, "yes"), (4, "not at all")], ITEM_SCHEMA
    )
    contaminated_texts = [
        f"yes, {phrase.upper().replace(' ', ' - ')} not at all",
        f"ask 前文{unspaced}后文",
    ]
    clean_texts = [
        unspaced[:-1],
        phrase.replace("inhabit", "avoid"),
        *phrase.split(" ", 1) * 6,
        *EDGE_CASE_TEXTS,
    ]
    docs = (
        table(spark, enumerate([*contaminated_texts, *clean_texts]))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    with pytest.warns(RuntimeWarning, match="too short to be searched: 2"):
        assert_rows(
            benchmark_overlaps(docs, benchmark),
            [(0, 1, 5, 5, 1, 5), (1, 2, 1, 1, 1, 1)],
        )
    assert_rows(find_unsearchable_items(benchmark), [(3, "yes"), (4, "not at all")])


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    item = ZipfTextGenerator().text(20)
    docs = table(
        spark,
        [(None, item), (1, item), (1, item), (2, "clean")],
        clashing=["contaminated"],
    )
    benchmark = table(spark, [(None, item)], ITEM_SCHEMA)
    flagged = (True, 1, None, 20)
    clean = (False, 0, None, 0)
    assert_rows(
        flag_contamination(docs, benchmark),
        [(None, *flagged), (1, *flagged), (1, *flagged), (2, *clean)],
    )
    assert_rows(drop_contaminated(docs, benchmark), [(2, "clean", "contaminated")])
    assert_rows(benchmark_overlaps(docs, table(spark, [], ITEM_SCHEMA)), [])
    assert_rows(flag_contamination(table(spark, []), benchmark), [])
