"""Brute-force reference implementations of the operators, using dicts that map ids to texts."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import regex

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
CHARACTER_CLASS_PATTERN = regex.compile(
    r"(?s)([ \t-\r])|([a-z])|([#*$%&|<>])|(\p{Lu})|([\p{L}\p{M}])|(\p{N})|([.,])|(.)"
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").translate(ASCII_LOWERCASE_TABLE))


def shingles(text):
    tokens = split_lowercase_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def find_near_duplicate_groups(texts):
    sets, component = {doc_id: shingles(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for a, b in combinations(sets, 2):
        if (
            component[a] != component[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(sets[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


def remove_repeats(texts, length):
    """Remove repeated substrings and return each document's original byte length, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, is_duplicate in zip(data, mask) if not is_duplicate),
        )
    return result


def maximal_repeats(strings, min_length):
    """Map each maximal repeat to its occurrences as (string index, start offset) pairs."""
    occurrences_by_substring = defaultdict(set)
    for i, data in enumerate(strings):
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= min_length:
                occurrences_by_substring[data[start:end]].add((i, start))

    def is_diverse(neighbours):
        return b"" in neighbours or len(neighbours) > 1

    return {
        repeat: occurrences
        for repeat, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_diverse(
            {strings[i][max(start - 1, 0) : start] for i, start in occurrences}
        )
        and is_diverse(
            {strings[i][start + len(repeat) :][:1] for i, start in occurrences}
        )
    }


def find_benchmark_overlaps(texts, items, window=16, min_words=8):
    """Find overlaps by checking every alignment in which a document and a benchmark item share a word."""

    def tokenize(text):
        return words(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
        )

    item_words = {item_id: tokenize(text) for item_id, text in items.items()}
    inverted_index = defaultdict(list)
    rows = []
    for item_id, tokens in item_words.items():
        for position, word in enumerate(tokens if len(tokens) >= min_words else []):
            inverted_index[word].append((item_id, position))
    for doc_id, text in texts.items():
        alignments, matches = defaultdict(list), defaultdict(set)
        for position, word in enumerate(tokenize(text)):
            for item_id, item_position in inverted_index[word]:
                alignments[item_id, position - item_position].append(position)
        for (item_id, _), positions in alignments.items():
            min_matches = math.ceil(0.75 * min(window, len(item_words[item_id])))
            for start in range(len(positions) - min_matches + 1):
                if positions[start + min_matches - 1] - positions[start] < window:
                    matches[item_id].update(positions[start : start + min_matches])
        rows += [
            (doc_id, i, len(item_words[i]), len(hits), min(hits), max(hits))
            for i, hits in matches.items()
        ]
    return rows


def compute_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def jensen_shannon(left, right):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = left / left.sum(), right / right.sum()
    return math.sqrt(abs(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2))


def evaluate_quality_rules(texts, rules):
    """Return the ``kept`` flag and the character and word distribution distances for texts in a single language."""
    frequencies = Counter(
        word for text in texts.values() for word in words(text) if word.isalpha()
    )
    common_words = sorted(frequencies, key=lambda word: (-frequencies[word], word))[
        : rules.n_common_words
    ]
    char_histograms = {
        doc_id: np.zeros(CHARACTER_CLASS_PATTERN.groups) for doc_id in texts
    }
    word_histograms = {}
    for doc_id, text in texts.items():
        for character, n in Counter(text or "").items():
            char_histograms[doc_id][
                CHARACTER_CLASS_PATTERN.match(character).lastindex - 1
            ] += n
        bins = Counter(word if word in common_words else None for word in words(text))
        word_histograms[doc_id] = np.array(
            [bins[word] for word in [None, *common_words]]
        )
    passing_ids = {
        doc_id for doc_id, text in texts.items() if not compute_base_metrics(text)[-1]
    }

    def score_documents(reference_ids):
        has_profile = (
            sum(word_histograms[doc_id].sum() for doc_id in reference_ids)
            >= rules.min_profile_words
        )

        def compute_distances(histograms, min_count):
            profile = sum(histograms[doc_id] for doc_id in reference_ids)
            eligible_ids = [
                doc_id
                for doc_id, counts in histograms.items()
                if has_profile and counts.sum() >= min_count
            ]
            return {
                doc_id: jensen_shannon(histograms[doc_id], profile)
                for doc_id in eligible_ids
            }

        char_distances = compute_distances(char_histograms, rules.min_characters)
        word_distances = compute_distances(word_histograms, rules.min_words_for_usage)
        for i in texts:
            scaled_distances = (
                char_distances.get(i, 0) / rules.max_character_distance,
                word_distances.get(i, 0) / rules.max_word_distance,
            )
            yield i, i in passing_ids and math.hypot(
                *scaled_distances
            ) <= 1, char_distances.get(i), word_distances.get(i)

    return list(
        score_documents(
            [doc_id for doc_id, is_kept, *_ in score_documents(passing_ids) if is_kept]
        )
    )
