from itertools import product
from string import ascii_lowercase
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, collect_by_id, table
from tests.support import assert_rows, read_rows
from tidewell.llm import jobs
from tidewell.llm.corpus import load
from tidewell.llm.quality_classifier import (
    TextEvidence,
    classify_quality,
    parse_url_site,
    with_site_posteriors,
)
from tidewell.operators import joins

DOC_SCHEMA = "doc_id bigint, source string, lang string, text string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
SCORE_SCHEMA = "doc_id bigint, host string, path string, p_clean double"


def test_job_scores_every_document(spark, given_dir, documents):
    rows = collect_by_id(jobs.quality_scores(spark, given_dir))
    assert rows.keys() == documents.keys()
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5)
        for row in rows.values()
    )


def test_rejects_low_quality_and_toxic_held_out_documents_and_keeps_clean_ones(
    spark, given_dir, labels, texts
):
    docs = load(spark, given_dir, "documents")
    model = TextEvidence.fit(
        docs, load(spark, given_dir, "labels").filter("doc_id % 4 != 0")
    )
    rows = collect_by_id(classify_quality(docs, model))

    def compute_keep_rate(**filters):
        doc_ids = [
            i
            for i, label in labels.items()
            if i % 4 == 0 and texts[i] and filters.items() <= label.items()
        ]
        return sum(rows[i].kept for i in doc_ids) / len(doc_ids)

    assert (
        compute_keep_rate(quality=1, toxic=0) >= 0.95
        and compute_keep_rate(quality=0) <= 0.1
        and compute_keep_rate(toxic=1) <= 0.4
    )


@pytest.mark.parametrize("hot_key_rows", [joins.HOT_KEY_ROWS, 50])
def test_site_priors_shift_ambiguous_scores_in_proportion_to_evidence(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    counts = {
        ("good", "a"): (95, 5),
        ("bad", "a"): (5, 95),
        ("mixed", "news"): (90, 10),
        ("mixed", "ads"): (10, 90),
    }
    counts |= {
        (f"plain{i}", path): (20 + i, 20 - i) for i in range(-8, 9) for path in "ab"
    }
    counts |= {("sparse", "a"): (0, 1), ("new", "a"): (0, 0), ("good", "new"): (0, 0)}
    rows = [
        (None, *site, p)
        for site, (n_good, n_bad) in counts.items()
        for p in [0.999] * n_good + [0.001] * n_bad
    ]
    rows += [(doc_id, *site, 0.5) for doc_id, site in enumerate(counts)] + [
        (-1, "bad", "a", 0.9999)
    ]
    posteriors = collect_by_id(
        with_site_posteriors(table(spark, rows, SCORE_SCHEMA), base_rate=0.5).dropna()
    )
    quality = {site: posteriors[doc_id].quality for doc_id, site in enumerate(counts)}
    assert (
        quality["good", "a"] > 0.9
        and quality["bad", "a"] < 0.1
        and posteriors[-1].quality > 0.99
    )
    assert quality["mixed", "news"] > 0.8 and quality["mixed", "ads"] < 0.2
    assert (
        quality["new", "a"] == pytest.approx(0.5, abs=0.01)
        and 0.35 < quality["sparse", "a"] < 0.49
    )
    assert quality["good", "new"] > 0.85


def reference_prior_strength(parents):
    """Return the ratio of within-group variance to variance between sibling groups (lists of probabilities)."""
    groups = [
        (np.array(group), np.concatenate(parent))
        for parent in parents
        for group in parent
    ]
    within_var = sum(group.sum() * (1 - group.mean()) for group, _ in groups) / sum(
        len(group) - 1 for group, _ in groups
    )
    between_ss = sum(
        len(group) * (group.mean() - parent.mean()) ** 2 for group, parent in groups
    )
    sizes, sibling_shares = np.array(
        [(len(group), 1 - len(group) / len(parent)) for group, parent in groups]
    ).T
    return within_var / (
        (between_ss - sibling_shares.sum() * within_var) / (sizes @ sibling_shares)
    )


def test_priors_and_posteriors_match_reference(spark):
    rng = np.random.default_rng(0)
    sites = [
        [
            rng.beta(p, 1 - p, rng.integers(1, 99)).clip(0.01, 0.99)
            for p in rate + rng.uniform(-0.2, 0.2, 3)
        ]
        for rate in rng.uniform(0.25, 0.75, 8)
    ]
    hosts = [np.concatenate(paths) for paths in sites]
    strengths = [2, reference_prior_strength([hosts]), reference_prior_strength(sites)]
    rows = []
    assert all(2 <= strength < 100 for strength in strengths)
    for host, path in product(range(8), range(3)):
        for p in sites[host][path].tolist():
            priors = [0.7]
            for group, strength in zip(
                [np.concatenate(hosts), hosts[host], sites[host][path]], strengths
            ):
                priors.append(
                    (group.sum() - p + strength * priors[-1])
                    / (len(group) - 1 + strength)
                )
            odds = p / (1 - p) / (0.7 / 0.3) * priors[-1] / (1 - priors[-1])
            rows.append(
                (len(rows), str(host), str(path), p, *priors[2:], odds / (1 + odds))
            )
    assert_rows(with_site_posteriors(table(spark, rows, SCORE_SCHEMA), 0.7), rows)


def test_page_scores_use_url_host_and_path_prefix(spark, given_dir):
    urls = {
        row["page_id"]: urlparse(row["url"] or "")
        for row in read_rows(f"{given_dir}/pages.parquet")
    }
    rows = jobs.page_quality_scores(spark, given_dir).collect()
    assert {row.page_id: row.host for row in rows} == {
        page_id: url.hostname for page_id, url in urls.items()
    }
    assert all(
        not row.path or urls[row.page_id].path.startswith(f"/{row.path}/")
        for row in rows
    )
    assert 0.5 < np.mean([row.kept for row in rows]) < 1


def test_priors_shrink_to_global_rate_when_sites_differ_only_by_chance(spark):
    rows = [
        (i, f"h{i % 20}", None, float(i // 20 % 5 > 0 or i == 0)) for i in range(1_000)
    ]
    priors = [
        row.path_prior
        for row in with_site_posteriors(table(spark, rows, SCORE_SCHEMA), 0.8).collect()
    ]
    assert priors == pytest.approx([0.8] * 1_000, abs=0.003)


def test_handles_edge_cases_with_capped_training_sample(spark):
    generator = ZipfTextGenerator()
    # The low-quality and toxic texts are synthetic; "grumble" is a placeholder for a toxic word.
    text_fns = [
        generator.text,
        generator.text,
        lambda n: "### ".join(generator.words(n)),
        lambda n: f"{generator.text(n)} Grumble!",
    ]
    rows = [(i, "a", "xx", text_fns[i % 4](80)) for i in range(400)]
    labels = [(i, int(i % 4 != 2), int(i % 4 == 3)) for i in range(400)] * 2
    labels += [(None, 1, 0), (900, None, 1), (901, 1, 0)]
    edge_cases = [
        *((900 + i, None, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "a", None, "x"),
        rows[0],
    ]
    docs = table(
        spark, rows + edge_cases, DOC_SCHEMA, ["host", "flaws", "quality", "p_clean"]
    )
    model = TextEvidence.fit(
        docs, table(spark, labels, LABEL_SCHEMA, ["text"]), max_examples=150
    )
    predictions = classify_quality(docs, model).collect()
    assert len(predictions) == len(rows + edge_cases) and all(
        0 <= row.quality <= 1 for row in predictions
    )
    assert all(
        row.kept == (row.doc_id % 4 < 2)
        for row in predictions
        if row.doc_id in range(400)
    )


def test_detects_unseen_variants_of_short_toxic_stem(spark):
    generator = ZipfTextGenerator()
    # The toxic texts are synthetic; "snip" with any suffix is a placeholder for a toxic word.
    toxic_words = (
        f"snip{first}{second}" for first, second in product(ascii_lowercase, repeat=2)
    )
    rows = [
        (
            i,
            "a",
            "xx",
            f"{generator.text(80)} {generator.text(1) if i % 3 else next(toxic_words)}",
        )
        for i in range(360)
    ]
    docs = table(spark, rows, DOC_SCHEMA)
    labels = table(spark, [(i, 1, int(i % 3 == 0)) for i in range(300)], LABEL_SCHEMA)
    predictions = classify_quality(docs, TextEvidence.fit(docs, labels))
    assert_rows(
        predictions.select("doc_id", "kept"), [(i, i % 3 > 0) for i in range(360)]
    )


def test_detects_toxic_word_at_end_of_long_text(spark):
    generator = ZipfTextGenerator()
    # The toxic texts are synthetic; "grumble" is a placeholder for a toxic word.
    rows = [
        (i, "a", "xx", generator.text(80) + " grumble" * (i % 3 == 0))
        for i in range(300)
    ]
    labels = table(spark, [(i, 1, int(i % 3 == 0)) for i in range(300)], LABEL_SCHEMA)
    model = TextEvidence.fit(table(spark, rows, DOC_SCHEMA), labels)
    long_text = generator.text(200_000)
    docs = table(
        spark,
        [(1, "a", "xx", long_text), (2, "a", "xx", f"{long_text} grumble")],
        DOC_SCHEMA,
    )
    assert_rows(
        classify_quality(docs, model).select("doc_id", "kept"), [(1, True), (2, False)]
    )


def test_keeps_all_documents_without_labels_and_handles_empty_input(spark):
    docs = table(spark, [(1, "a", "xx", "$$$")], DOC_SCHEMA)
    model = TextEvidence.fit(docs, table(spark, [], LABEL_SCHEMA))
    assert_rows(classify_quality(docs, model).select("kept"), [(True,)])
    assert_rows(classify_quality(table(spark, [], DOC_SCHEMA), model), [])


def test_parse_url_site_extracts_host_and_path_prefix(spark):
    urls = ["https://Blog.example.com/en/5?x=1", "http://example.org/a", "no url", None]
    urls_df = table(spark, zip(urls), "url string")
    assert_rows(
        urls_df.select(*parse_url_site("url")),
        [("blog.example.com", "en"), ("example.org", ""), *[(None, None)] * 2],
    )
