from tests.llm import plain
from tests.llm.samples import ZipfTextGenerator, table
from tests.llm.test_repeats import group_occurrences
from tidewell.llm import repeat_groups


def test_long_suffixes_are_sorted_by_short_keys(spark, monkeypatch):
    monkeypatch.setattr(repeat_groups, "KEY_NAMES", 7, raising=False)
    max_key_lengths = []
    with_position = repeat_groups.with_position

    def with_position_spy(df, sort_cols, **kwargs):
        indexed_df = with_position(df, sort_cols, **kwargs)
        max_key_lengths.append(
            indexed_df.selectExpr(f"max(length({sort_cols[0]}))").first()[0]
        )
        return indexed_df

    monkeypatch.setattr(repeat_groups, "with_position", with_position_spy)
    # Synthetic data: near-duplicates of a text that many other documents quote, plus periodic text.
    long_text = ZipfTextGenerator().text(200)
    quotes = [
        f"#{long_text[start : start + 40]}#" for start in range(0, len(long_text), 40)
    ]
    texts = [
        long_text,
        long_text,
        f"{long_text[:700]}#{long_text[701:]}",
        long_text[:-50],
        "abc" * 40,
        *quotes,
    ]
    actual = repeat_groups.maximal_repeats(table(spark, enumerate(texts)), 24).collect()
    assert group_occurrences(actual, texts) == plain.maximal_repeats(
        [text.encode() for text in texts], 24
    )
    assert max(max_key_lengths) < 200
