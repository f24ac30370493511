"""A BM25 inverted index with posting lists sorted by descending impact, using integer arithmetic.

The index is a plain table partitioned by document: each *shard* holds the posting lists for a few megabytes of text.
Even a very frequent term therefore has just one short list per shard, and building the index needs no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_by_weight,
    find_run_offsets,
    slice_text_batches,
)
from tidewell.llm.corpus import select_id_and_text
from tidewell.llm.words import SPACE, Words
from tidewell.runtime import create_local_dataframe, materialize
from tidewell.sources.files import read_table, write_table

# All non-alphanumeric ASCII characters.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

SHARD_BYTES = 8 << 20
# Per-row overhead added to the text size, so that shard-local document indices fit in 16 bits.
ROW_BYTES = 128
DOC_NUMBER, DOC_BITS = np.uint16, 16
IMPACT, IMPACT_BITS = np.int32, 20

POSTINGS_SCHEMA = "shard long, term string, n_docs long, docs binary, impacts binary, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25Config:
    """BM25 parameters: term frequency saturation ``k1``, in tenths, and length normalisation ``b``, in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / mean length)`` for each document length, scaled by 1,000."""
        relative_lengths = (
            self.b_percent * n_docs * lengths.astype(object) // max(n_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impacts(frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency (at most 1), scaled by 1,000,000."""
        return 10**9 * frequencies // (1000 * frequencies + damping)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on ``SEPARATORS`` with A to Z lower-cased; return the flattened terms and per-text offsets."""
    words = Words.between_spaces(texts, SEPARATORS)
    return (
        to_binary_array(
            words.data[words.data != SPACE], lengths_to_offsets(words.lengths)
        ).view(pa.string()),
        words.bounds,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        lengths = Words.between_spaces(docs["text"], SEPARATORS).counts
        yield pa.record_batch(
            {"n_docs": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}
        )


def _build_inverted_index(
    docs: pa.RecordBatch, bm25: Bm25Config, n_docs: int, n_terms: int
) -> pa.Table:
    """Index one shard: a null-term row mapping local document indices to ids, followed by one row per term."""
    docs = docs.take(pc.sort_indices(docs["doc_id"]))
    terms, doc_offsets = split_terms(docs["text"])
    encoded = terms.dictionary_encode()
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << DOC_BITS
        | offsets_to_parent_indices(doc_offsets)
    )
    run_offsets = find_run_offsets(occurrences)
    term_ids, doc_indices = np.divmod(occurrences[run_offsets[:-1]], 1 << DOC_BITS)
    impacts = bm25.impacts(
        np.diff(run_offsets),
        bm25.damping(np.diff(doc_offsets), n_docs, n_terms)[doc_indices],
    )

    max_impact = (1 << IMPACT_BITS) - 1
    postings = np.sort(
        (term_ids << IMPACT_BITS | max_impact - impacts) << DOC_BITS | doc_indices
    )
    term_offsets = find_run_offsets(term_ids)
    columns = {
        "term": encoded.dictionary,
        "n_docs": np.diff(term_offsets),
        "docs": to_binary_array(postings.astype(DOC_NUMBER), term_offsets),
        "impacts": to_binary_array(
            (max_impact - (postings >> DOC_BITS & max_impact)).astype(IMPACT),
            term_offsets,
        ),
    }
    doc_ids = pa.table(
        {"doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])}
    )
    return pa.concat_tables(
        [doc_ids, pa.table(columns)], promote_options="default"
    ).select([*columns, "doc_ids"])


def _shards(
    shard_bytes: int, invert: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, shard_bytes
        ):
            postings = invert(batch.slice(start, end - start))
            yield from postings.add_column(
                0, "shard", pa.repeat(next(shard_ids), len(postings))
            ).to_batches()


@dataclass(frozen=True)
class LexicalIndex:
    """The posting ``lists`` of all terms (``POSTINGS_SCHEMA``), and the number of documents with at least one term."""

    lists: DataFrame
    n_docs: int

    @classmethod
    def build(cls, docs: DataFrame, bm25: Bm25Config = Bm25Config()) -> "LexicalIndex":
        """Index the full ``text`` of every row.

        Each row is a separate document, even if its id is null or duplicated. Null or empty texts have no terms and
        are excluded from corpus statistics. A very long text ends its shard, and empty input gives an empty index.
        """
        texts = select_id_and_text(docs)
        counts = texts.select("text").mapInArrow(
            _count_terms, "n_docs long, n_terms long"
        )
        n_docs, n_terms = (
            total or 0
            for total in counts.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        )
        index_shard = partial(
            _build_inverted_index, bm25=bm25, n_docs=n_docs, n_terms=n_terms
        )
        return cls(
            materialize(
                texts.mapInArrow(
                    partial(_shards, SHARD_BYTES, index_shard), POSTINGS_SCHEMA
                )
            ),
            n_docs,
        )

    def save(self, path: str) -> None:
        """Write the index as a Parquet table, with the document count in a null-``shard`` row."""
        doc_count_df = create_local_dataframe(
            self.lists.sparkSession, [(self.n_docs,)], "n_docs long"
        )
        write_table(
            self.lists.unionByName(doc_count_df, allowMissingColumns=True), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load a saved index, so that later queries can run without rereading the documents."""
        rows = read_table(spark, path, POSTINGS_SCHEMA)
        return cls(
            rows.filter("shard is not null"),
            rows.filter("shard is null").agg(F.sum("n_docs")).first()[0],
        )

    def weights(self, terms: DataFrame) -> DataFrame:
        """Return the IDF ``weight``, scaled by 1,000, of each given ``term`` that occurs in the corpus."""
        by_term = self.lists.join(terms, "term", "left_semi").groupBy("term")
        return by_term.agg(
            F.floor(
                1000 * F.log((2.0 * self.n_docs + 2) / (2 * F.sum("n_docs") + 1))
            ).alias("weight")
        )
