"""Binary sentiment analysis jobs for social posts: cleaning, labelling, encoding and classification."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.arrays import total
from tidewell.functions.strings import normalise_name, words
from tidewell.operators import metrics
from tidewell.operators.joins import union_with_source
from tidewell.operators.splits import HOLDOUT_80_20, ordered_split, random_split
from tidewell.operators.summaries import label_counts, value_counts
from tidewell.operators.text.cleaning import UNMAPPED_LABEL, clean_social, map_labels
from tidewell.operators.text.encoding import (
    WordPieceTokenizer,
    summarize_sequence_lengths,
    pad_sequences,
    score_with_onnx,
)
from tidewell.operators.text.polarity import PolarityModel, train_by_epochs
from tidewell.runtime import materialize, new_scratch_path, run_concurrently
from tidewell.sources.files import read_corpus, store, store_corpus, write_reports
from tidewell.sources.tables import load, load_word_list

KEY = "post_id"
LABELS = [0, 1]
N_EPOCHS = 4
TRAIN_VALIDATION_SPLIT = {"fit": Fraction(4, 5), "validation": Fraction(1)}

# Special token IDs and input sequence length of the language model.
UNKNOWN_CODE, START_CODE, END_CODE = 100, 101, 102
INPUT_LENGTH = 128


def _add_sentiment_labels(posts: DataFrame, data_dir: str) -> DataFrame:
    return map_labels(
        posts,
        "sentiment",
        load_word_list(posts.sparkSession, data_dir, "emotion", "score"),
    )


def _load_cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = clean_social(
        load(spark, data_dir, "social_posts", spread=True),
        KEY,
        load_word_list(spark, data_dir, "banned"),
    )
    return _add_sentiment_labels(posts, data_dir).select(
        KEY, "clean_text", "score", "label"
    )


def _build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid posts 80/20 into train and test in ID order, flagging a random 20% of train for validation."""
    valid_posts = materialize(_load_cleaned_posts(spark, data_dir)).filter(
        F.col("label").isin(LABELS) & F.isnotnull("clean_text")
    )
    posts = ordered_split(valid_posts.drop("score"), [KEY], HOLDOUT_80_20)
    train_df = random_split(
        posts.filter("split = 'train'"), KEY, TRAIN_VALIDATION_SPLIT, column="part"
    )
    corpus = train_df.unionByName(
        posts.filter("split = 'test'"), allowMissingColumns=True
    )
    return corpus.selectExpr(
        KEY, "split", "part <=> 'validation' as is_validation", "label", "clean_text"
    )


def _encode_posts(posts: DataFrame, data_dir: str) -> DataFrame:
    tokenizer = WordPieceTokenizer(
        load_word_list(posts.sparkSession, data_dir, "piece", "code"), UNKNOWN_CODE
    )
    token_ids = tokenizer.encode(
        words(F.lower("clean_text")), INPUT_LENGTH, start=START_CODE, end=END_CODE
    )
    return pad_sequences(posts.withColumn("input_ids", token_ids), INPUT_LENGTH).drop(
        "clean_text"
    )


def _train(corpus: DataFrame, out_dir: str) -> DataFrame:
    """Train for four epochs, save the batch log and the best model, and return per-epoch metrics."""
    train_df = corpus.filter("split = 'train' and not is_validation")
    validation_df = corpus.filter("is_validation")
    models, batch_log = train_by_epochs(train_df, validation_df, KEY, N_EPOCHS)
    epoch_metrics = metrics.summarize_epochs(store(batch_log, f"{out_dir}/batch_log"))
    best = epoch_metrics.filter("is_best").first()
    models[best.epoch if best else 1].save(corpus.sparkSession, f"{out_dir}/model")
    return epoch_metrics


def sentiment_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per label and per emotion name missing from the lexicon."""
    posts = _add_sentiment_labels(load(spark, data_dir, "social_posts"), data_dir)
    unmapped = value_counts(
        posts.filter(F.col("label") == UNMAPPED_LABEL),
        normalise_name(F.nvl("sentiment", F.lit(""))),
    )
    labels = label_counts(posts, "label", [*LABELS, UNMAPPED_LABEL]).withColumn(
        "value", F.expr("string(value)")
    )
    return union_with_source({"label": labels, "unmapped": unmapped}, "kind").toDF(
        "kind", "item", "n_posts"
    )


def sentiment_posts_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the posts, map emotion names to binary labels, and write the result with a label audit report."""
    out_dir = out_dir or new_scratch_path(spark)
    posts, _ = run_concurrently(
        spark,
        lambda: store(_load_cleaned_posts(spark, data_dir), f"{out_dir}/clean_posts"),
        lambda: write_reports(
            out_dir, label_audit=sentiment_label_audit(spark, data_dir)
        ),
    )
    return posts


def sentiment_corpus_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid posts as fixed-length token ID sequences with attention masks, partitioned by split."""
    out_dir = out_dir or new_scratch_path(spark)
    corpus = store_corpus(
        _encode_posts(_build_corpus(spark, data_dir), data_dir),
        f"{out_dir}/encoded_posts",
    )
    train_df = read_corpus(spark, f"{out_dir}/encoded_posts", corpus.schema, "train")
    write_reports(
        out_dir,
        train_lengths=summarize_sequence_lengths(
            train_df, total("attention_mask"), INPUT_LENGTH
        ),
    )
    return corpus


def sentiment_epoch_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train for four epochs, save the model with the lowest validation loss, and return per-epoch metrics."""
    return _train(_build_corpus(spark, data_dir), out_dir or new_scratch_path(spark))


def sentiment_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier from raw posts, reload it to score the latest 20%, and write its test metrics."""
    out_dir = out_dir or new_scratch_path(spark)
    corpus = _build_corpus(spark, data_dir)
    _train(corpus, out_dir)
    probability = PolarityModel.load(spark, f"{out_dir}/model").probability(
        "clean_text"
    )
    test_df = corpus.filter("split = 'test'").select(
        KEY, "label", probability.alias("probability")
    )
    predictions = store(metrics.with_prediction(test_df), f"{out_dir}/predictions")
    write_reports(out_dir, **metrics.evaluation_tables(predictions, LABELS))
    return predictions


def sentiment_supplied_model_scoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score posts that have text with a binary ONNX classifier: ``model_path`` or the latest in ``sentiment_model``."""
    if model_path:
        model_row = (
            spark.read.format("binaryFile").load(model_path).select("content").first()
        )
    else:
        model_row = (
            load(spark, data_dir, "sentiment_model")
            .orderBy(F.desc("model_id"))
            .select("onnx")
            .first()
        )
    if not model_row:
        raise ValueError(f"{model_path or data_dir} holds no model to score with.")
    posts = _encode_posts(
        _load_cleaned_posts(spark, data_dir).dropna(subset="clean_text"), data_dir
    )
    scored = score_with_onnx(posts, model_row[0], INPUT_LENGTH)
    return metrics.with_prediction(
        scored.selectExpr(KEY, "label", "probabilities[1] as probability")
    )


JOBS = [
    sentiment_label_audit,
    sentiment_posts_clean,
    sentiment_corpus_encode,
    sentiment_epoch_selection,
    sentiment_classifier,
    sentiment_supplied_model_scoring,
]
