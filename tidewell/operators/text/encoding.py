"""Token ID encoding for language models, and batch inference with a user-supplied model."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidewell.runtime import collect_bounded

MAX_VOCABULARY_SIZE = 1_000_000
CONTINUATION_PREFIX = "##"


def _tokenize_word(
    word: str, vocab: dict[str, int], max_piece_length: int, unknown: int
) -> list[int]:
    """Tokenize a word by greedy longest-match-first; return ``[unknown]`` if any part has no match."""
    token_ids, start = [], 0
    while start < len(word):
        prefix = CONTINUATION_PREFIX if start else ""
        ends = range(min(len(word), start + max_piece_length), start, -1)
        end = next((end for end in ends if prefix + word[start:end] in vocab), None)
        if end is None:
            return [unknown]
        token_ids.append(vocab[prefix + word[start:end]])
        start = end
    return token_ids


class WordPieceTokenizer:
    """A WordPiece tokenizer whose vocabulary (``term``, ``code``) is size-checked and then broadcast."""

    def __init__(self, vocab_df: DataFrame, unknown: int):
        vocab = dict(
            collect_bounded(
                vocab_df.select("term", "code"), MAX_VOCABULARY_SIZE, "word pieces"
            )
        )
        vocab_bc = vocab_df.sparkSession.sparkContext.broadcast(vocab)
        max_piece_length = max(map(len, vocab), default=0)

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenize = lru_cache(1 << 18)(
                lambda word: _tokenize_word(
                    word, vocab_bc.value, max_piece_length, unknown
                )
            )
            for texts in batches:
                encoded = [
                    [token_id for word in text for token_id in tokenize(word)]
                    for text in texts.to_pylist()
                ]
                yield pa.array(encoded, pa.list_(pa.int32()))

        self._encode = F.arrow_udf(encode, "array<int>")

    def encode(
        self, words: Column, max_length: int, end: int, start: int | None = None
    ) -> Column:
        """Encode ``words`` as token IDs, truncated to ``max_length`` including the special start and end tokens."""
        prefix = [] if start is None else [F.lit([start])]
        return F.concat(
            *prefix,
            F.slice(self._encode(words), 1, max_length - 1 - len(prefix)),
            F.lit([end]),
        )


def pad_sequences(encoded_df: DataFrame, length: int) -> DataFrame:
    """Right-pad ``input_ids`` with zeros, and add an ``attention_mask`` that marks the non-padding tokens."""
    padding = f"array_repeat(0, {length} - size(input_ids))"
    unpadded = {
        "input_ids": "input_ids",
        "attention_mask": "array_repeat(1, size(input_ids))",
    }
    return encoded_df.withColumns(
        {name: F.expr(f"concat({expr}, {padding})") for name, expr in unpadded.items()}
    )


def summarize_sequence_lengths(
    encoded_df: DataFrame, length: Column, max_length: int
) -> DataFrame:
    """Return the text count, mean length and number of texts at ``max_length``, to check if the limit is too low."""
    lengths = encoded_df.select(length.alias("n"))
    return lengths.selectExpr(
        "count(*) n_texts",
        "avg(n) mean_length",
        f"count_if(n >= {max_length}) n_at_limit",
    )


def score_with_onnx(
    encoded_df: DataFrame, model: bytes, length: int, batch_size: int = 64
) -> DataFrame:
    """Add the class ``probabilities`` from an ONNX model that maps input_ids and attention_mask to logits.

    The model is broadcast, and each Python worker loads it once. Requires ``onnxruntime``.
    """
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(bytes(model))

    def load_model():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_bc.value, options, providers=["CPUExecutionProvider"]
        )

        def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(ids),
            }
            input_feed = {
                node.name: inputs[node.name].astype(np.int64)
                for node in session.get_inputs()
            }
            logits = session.run(None, input_feed)[0]
            exp_logits = np.exp(
                logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
            )
            return exp_logits / exp_logits.sum(axis=1, keepdims=True)

        return predict

    predict_udf = predict_batch_udf(
        load_model,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[length], [length]],
    )
    return encoded_df.withColumn(
        "probabilities", predict_udf("input_ids", "attention_mask")
    )
