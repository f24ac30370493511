"""Python reference implementations of the text processing rules, used to validate the distributed versions."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from tests.support import read_rows


class TextResources:
    """Lookup tables and word vectors loaded from a data directory."""

    def __init__(self, data_dir):
        lookups = defaultdict(dict)
        for row in read_rows(f"{data_dir}/lookups.parquet"):
            value = {
                "lemma": row["lemma"],
                "emotion": row["score"],
                "piece": row["code"],
            }.get(row["list_name"], True)
            if value is not None:
                lookups[row["list_name"]][row["term"]] = value
        for row in read_rows(f"{data_dir}/word_vectors.parquet"):
            lookups[row["kind"]][row["token"]] = np.array(row["vector"])
        self.stop = lookups["stop"]
        self.lemma = lookups["lemma"]
        self.emotion = lookups["emotion"]
        self.banned = lookups["banned"]
        self.piece = lookups["piece"]
        self.word = lookups["word"]
        self.gram = lookups["gram"]
        self.zeros = 0 * next(iter(self.word.values()))

    def mean(self, vectors):
        return np.mean(vectors, axis=0) if vectors else self.zeros

    def embed(self, tokens):
        return self.mean([self.word[token] for token in tokens if token in self.word])

    def embed_subwords(self, word):
        ngrams = [
            f"<{word}>"[i : i + n]
            for n in (3, 4, 5, 6)
            for i in range(len(word) + 3 - n)
        ]
        word_vectors = [self.word[word]] if word in self.word else []
        return self.mean(
            word_vectors + [self.gram[ngram] for ngram in ngrams if ngram in self.gram]
        )

    def product_words(self, text):
        tokens = [
            self.lemma.get(token, token).lower()
            for token in text.split()
            if token not in self.stop
        ]
        tokens = [
            re.sub("(http|www).+", "", re.sub("[^a-z]", "", token)) for token in tokens
        ]
        return [token for token in tokens if token][:100]

    def clean_post(self, text):
        if text is None:
            return None
        allowed_chars = (c for c in text if c.isalnum() or c.isspace() or c == "_")
        cleaned = "".join(
            c for c in allowed_chars if ord(c) < 0x10000 and not c.isdecimal()
        )
        return " ".join(
            word
            for word in cleaned.split()
            if word.lower() not in map(str.lower, self.banned)
        )

    def post_score(self, name):
        lookup_key = name and name.strip().lower()
        return max(
            (
                score
                for term, score in self.emotion.items()
                if term.strip().lower() == lookup_key
            ),
            default=None,
        )

    def codes(self, words, unknown_id):
        token_ids = []
        for word in words:
            remaining, piece_ids = word, []
            while remaining:
                prefix = "##" if piece_ids else ""
                match_lengths = [
                    n
                    for n in range(1, len(remaining) + 1)
                    if prefix + remaining[:n] in self.piece
                ]
                if not match_lengths:
                    piece_ids = [unknown_id]
                    break
                piece_ids.append(self.piece[prefix + remaining[: match_lengths[-1]]])
                remaining = remaining[match_lengths[-1] :]
            token_ids += piece_ids
        return token_ids

    def lemmatize(self, text):
        tokens = (
            "".join(characters)
            for _, characters in groupby((text or "").lower(), str.isalpha)
        )
        return "".join(
            self.lemma.get(token, token) if token.isalpha() else token
            for token in tokens
        )

    def term_runs(self, text):
        """Group a text's terms into runs of consecutive terms separated only by whitespace or hyphens."""
        runs = [[]]
        for _, characters in groupby(text.lower(), str.isalnum):
            token = "".join(characters)
            if token.isalpha() and token not in self.stop:
                runs[-1].append(self.lemma.get(token, token))
            elif token.replace("-", "").strip():
                runs.append([])
        return [run for run in runs if run]

    def terms(self, text):
        return [term for run in self.term_runs(text) for term in run]


def tfidf(docs, labels):
    """Return the count and TF-IDF weight of every vocabulary term in each document."""
    counts = {
        doc_id: Counter(word for word in words if len(word) > 1)
        for doc_id, words in docs.items()
    }
    train_counts = [counts[doc_id] for doc_id in docs if labels[doc_id] is not None]
    corpus_freq = Counter(
        term for term_freq in train_counts for term in term_freq.elements()
    )
    doc_freq = Counter(term for term_freq in train_counts for term in term_freq)
    vocabulary = sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[:5000]
    idf = {
        term: math.log((1 + len(train_counts)) / (1 + doc_freq[term])) + 1
        for term in vocabulary
    }
    result = {}
    for doc_id, term_freq in counts.items():
        norm = math.hypot(
            *(count * idf.get(term, 0) for term, count in term_freq.items())
        )
        result[doc_id] = {
            term: (count, count * idf[term] / norm)
            for term, count in term_freq.items()
            if term in idf
        }
    return result


def naive_bayes(weights, labels):
    """Return the most probable label for each document and its probability."""
    class_counts = Counter(label for label in labels.values() if label is not None)
    class_term_weights = defaultdict(Counter)
    for doc_id, terms in weights.items():
        class_term_weights[labels[doc_id]].update(
            {term: weight for term, (_, weight) in terms.items()}
        )
    n_terms = len({term for terms in weights.values() for term in terms})
    smoothed_totals = {
        label: n_terms + class_term_weights[label].total() for label in class_counts
    }
    result = {}
    for doc_id, terms in weights.items():
        scores = {
            label: math.log(class_counts[label] / class_counts.total())
            + sum(
                weight
                * math.log(
                    (1 + class_term_weights[label][term]) / smoothed_totals[label]
                )
                for term, (_, weight) in terms.items()
            )
            for label in sorted(class_counts)
        }
        best_label = max(scores, key=scores.get)
        result[doc_id] = best_label, 1 / sum(
            math.exp(score - scores[best_label]) for score in scores.values()
        )
    return result


def rank_words(terms):
    graph = {term: set() for term in terms}
    for a, b in zip(terms, terms[1:]):
        if a != b:
            graph[a].add(b)
            graph[b].add(a)
    ranks = {term: 1 / len(graph) for term in graph}
    for _ in range(30):
        ranks = {
            term: 0.15 / len(ranks)
            + 0.85
            * sum(ranks[neighbour] / len(graph[neighbour]) for neighbour in neighbours)
            for term, neighbours in graph.items()
        }
    return ranks


def cosine(a, b):
    return (
        round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 6)
        if a.any() and b.any()
        else 0.0
    )


def jaccard(a, b):
    return len(set(a) & set(b)) / max(len(set(a) | set(b)), 1)
