"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, sampled from labelled documents and indexed by a suffix automaton. A document is
greedily parsed into the longest phrases found in each reference. Encoding a phrase costs log2(reference length) bits,
which makes references of different lengths comparable, and the language with the lowest total cost is predicted.
The automata are bounded in size and broadcast, so prediction needs no shuffle.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    broadcast_lazy,
    slice_text_batches,
)
from tidewell.llm.corpus import select_id_and_text
from tidewell.llm.suffix_automaton import Lanes, SuffixAutomaton
from tidewell.operators.joins import broadcast_if_small, semi_join
from tidewell.operators.ordering import top_per_group
from tidewell.runtime import (
    collect_bounded,
    drop_materialized,
    create_local_dataframe,
    materialize,
    materialize_with_count,
)
from tidewell.sources.files import read_table, write_table

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
PASSAGE_CHARS = 256
SLICE_BYTES = 2 << 20

# Symbol ids for non-word characters, out-of-vocabulary letters and the first letter of the alphabet.
GAP, FOREIGN, FIRST_LETTER = 1, 2, 3
# A character missing from the reference is encoded as a literal code point, at this cost.
SPELLING_BITS = math.log2(sys.maxunicode + 1)

PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, runner_up string, n_phrases long, bits_per_char double"
MODEL_SCHEMA = (
    "lang string, labels binary, targets binary, phrase_bits double, letters string"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the training sample.

    Each language uses at most ``max_examples`` distinct texts, sampled by hash. Its reference is built from their
    passages in round-robin order, up to ``reference_chars`` or an equal share of ``total_chars``, whichever is
    smaller. An automaton takes about 40 bytes per character.
    """

    max_examples: int = 1_000
    reference_chars: int = 128_000
    total_chars: int = 4_000_000


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _normalise_letter(character: str) -> str | None:
    """Return a letter or combining mark in lower case, and None for anything else."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else None


def encode_texts(
    texts: pa.Array, alphabet: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened symbol ids and per-text offsets, with a single ``GAP`` before, between and after words."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    code_points = _to_code_points(to_byte_buffer(padded)[0].tobytes().decode())
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    symbol_lookup = np.bincount(code_points).astype(np.int32)
    for code_point in np.flatnonzero(symbol_lookup).tolist():
        letter = _normalise_letter(chr(code_point))
        symbol_lookup[code_point] = alphabet.get(letter, FOREIGN) if letter else GAP
    symbols = symbol_lookup.take(code_points)
    keep_mask = symbols != GAP
    keep_mask[1:] |= symbols[:-1] != GAP
    keep_mask[offsets[:-1]] = True
    return symbols[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def _has_letter(col_name: str) -> Column:
    return F.col(col_name).rlike(r"\p{L}")


def _build_reference_texts(labelled: DataFrame, config: SamplingConfig) -> DataFrame:
    """Materialize one row per language, with its ``lang`` and reference ``text``."""
    texts = labelled.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    hashed = texts.filter(F.isnotnull("lang") & _has_letter("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    buckets = hashed.groupBy(
        "lang", F.pmod("draw", F.lit(config.max_examples)).alias("bin")
    )
    sample_keys, n_samples = materialize_with_count(
        buckets.agg(F.min("draw").alias("draw"))
    )
    n_languages = len(
        collect_bounded(
            sample_keys.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    n_passages = max(
        min(config.reference_chars, config.total_chars // max(n_languages, 1))
        // PASSAGE_CHARS,
        1,
    )

    examples = semi_join(
        hashed, broadcast_if_small(sample_keys, n_samples), ["lang", "draw"]
    ).distinct()
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    shuffled = F.sort_array(
        F.transform(
            passages,
            lambda passage: F.struct(F.xxhash64(passage), passage.alias("text")),
        )
    )
    exploded = examples.select(
        "lang",
        F.posexplode(F.slice(shuffled["text"], 1, n_passages)).alias("turn", "text"),
    )
    deduplicated = exploded.groupBy("lang", "text").agg(F.min("turn").alias("turn"))
    sampled = top_per_group(
        deduplicated, ["lang"], ["turn", F.xxhash64("text"), "text"], n_passages
    )
    references = materialize(
        sampled.groupBy("lang").agg(
            F.expr("array_join(sort_array(collect_list(text)), ' ') text")
        )
    )
    drop_materialized(sample_keys)
    return references


def _build_automata(
    alphabet: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            symbols, _ = encode_texts(batch["text"].slice(row, 1), alphabet)
            automaton = SuffixAutomaton.of(symbols, FIRST_LETTER + len(alphabet))
            tables = {
                "labels": [automaton.labels.tobytes()],
                "targets": [automaton.targets.tobytes()],
            }
            yield pa.record_batch(
                {
                    "lang": batch["lang"].slice(row, 1),
                    "n_symbols": [len(symbols)],
                    **tables,
                }
            )


class Language(NamedTuple):
    """A language, the suffix automaton of its reference text, and its encoding cost per phrase in bits."""

    name: str
    automaton: SuffixAutomaton
    phrase_bits: float

    @classmethod
    def from_bytes(
        cls, name: str, labels: bytes, targets: bytes, phrase_bits: float
    ) -> "Language":
        """Deserialize a language from its automaton's label and target arrays."""
        return cls(
            name,
            SuffixAutomaton(
                *(np.frombuffer(table, np.int32) for table in (labels, targets))
            ),
            phrase_bits,
        )


def _predict_batch(
    alphabet: dict[str, int], languages: list[Language], docs: pa.RecordBatch
) -> pa.RecordBatch:
    symbols, offsets = encode_texts(docs["text"], alphabet)
    lanes = Lanes.of(symbols, offsets)
    doc_indices = np.arange(len(docs))
    # Two sentinel rows with infinite cost guarantee that a best and a second-best entry always exist.
    bits = np.full((len(languages) + 2, len(docs)), np.inf)
    phrase_counts = np.zeros(bits.shape, np.int64)
    for lang_idx, (_, automaton, phrase_bits) in enumerate(languages):
        phrase_counts[lang_idx] = automaton.count_phrases(lanes)
        n_missing = np.add.reduceat(
            automaton.lacks(symbols), offsets[:-1], dtype=np.int64
        )
        bits[lang_idx] = (
            phrase_counts[lang_idx] * phrase_bits + n_missing * SPELLING_BITS
        )
    bits[:, ~docs["has_letter"].to_numpy(zero_copy_only=False)] = np.inf

    best_idx, second_idx = np.argsort(bits, axis=0, kind="stable")[:2]
    best_bits = bits[best_idx, doc_indices]
    second_bits = bits[second_idx, doc_indices]
    names = pa.array([language.name for language in languages], pa.string())
    is_undetermined = np.isinf(best_bits)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "lang_pred": names.take(pa.array(best_idx, mask=is_undetermined)).fill_null(
                UNDETERMINED
            ),
            "score": 1
            - np.divide(
                best_bits, second_bits, out=np.ones(len(docs)), where=~is_undetermined
            ),
            "runner_up": names.take(pa.array(second_idx, mask=np.isinf(second_bits))),
            "n_phrases": pa.array(
                phrase_counts[best_idx, doc_indices], mask=is_undetermined
            ),
            "bits_per_char": pa.array(
                best_bits / np.diff(offsets), mask=is_undetermined
            ),
        }
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the symbol id of each letter in the reference texts, and the languages sorted by name."""

    alphabet: dict[str, int]
    languages: list[Language]

    @classmethod
    def fit(
        cls, labelled: DataFrame, config: SamplingConfig = SamplingConfig()
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns only, within the sampling limits of ``config``.

        Rows with a null language or no letters are ignored, and duplicates count once. Passages are sampled
        round-robin so that very long texts do not crowd out the others. Empty input gives a model with no languages.
        """
        references = _build_reference_texts(labelled, config)
        characters = {
            character
            for (text,) in references.select("text").collect()
            for character in set(text)
        }
        letters = sorted(set(map(_normalise_letter, characters)) - {None})
        alphabet = {
            letter: symbol for symbol, letter in enumerate(letters, FIRST_LETTER)
        }
        repartitioned = references.repartition(
            labelled.sparkSession.sparkContext.defaultParallelism
        )
        schema = "lang string, n_symbols long, labels binary, targets binary"
        languages = [
            Language.from_bytes(name, *tables, math.log2(n_symbols))
            for name, n_symbols, *tables in sorted(
                repartitioned.mapInArrow(
                    partial(_build_automata, alphabet), schema
                ).collect()
            )
        ]
        drop_materialized(references)
        return cls(alphabet, languages)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table: one row per language, plus a null-``lang`` row for the alphabet."""
        rows = [
            (name, automaton.labels.tobytes(), automaton.targets.tobytes(), bits)
            for name, automaton, bits in self.languages
        ]
        letters = "".join(sorted(self.alphabet, key=self.alphabet.get))
        write_table(
            create_local_dataframe(
                spark, [*rows, (None, None, None, None, letters)], MODEL_SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load a saved model, so that new, unlabelled data can be classified against the same references."""
        rows = collect_bounded(
            read_table(spark, path, MODEL_SCHEMA),
            MAX_LANGUAGES + 1,
            "rows of a language model",
        )
        (letters,) = (row.letters for row in rows if row.lang is None)
        languages = sorted(row[:-1] for row in rows if row.lang is not None)
        alphabet = {
            letter: symbol for symbol, letter in enumerate(letters, FIRST_LETTER)
        }
        return cls(alphabet, [Language.from_bytes(*row) for row in languages])

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its full ``text`` only, returning the ``PREDICTION_SCHEMA`` columns.

        ``score`` is the fraction of bits saved relative to the runner-up. It is 0 for a tie, which is broken by
        language name, and 1 if the model has only one language. Null, empty and letterless texts are ``UNDETERMINED``
        with score 0, as are all texts if the model has no languages. Parsing is exact for texts of any length. Ids
        are passed through, so they may be null or duplicated. Empty input returns no rows.
        """
        predict_batch = partial(_predict_batch, self.alphabet, self.languages)
        get_predictor = broadcast_lazy(docs.sparkSession, lambda: predict_batch)

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(get_predictor(), slice_text_batches(batches, SLICE_BYTES))

        texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
        return texts.withColumn("has_letter", _has_letter("text")).mapInArrow(
            predict_partition, PREDICTION_SCHEMA
        )
