"""Product classification jobs: text cleaning, feature extraction, model training and scoring."""

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import metrics
from tidewell.operators.joins import append, union_with_source
from tidewell.operators.splits import HOLDOUT_70_15_15, HOLDOUT_70_30, random_split
from tidewell.operators.tables import get_distinct_labels, encode_labels
from tidewell.operators.text.classifiers import (
    classify_embeddings,
    compare_tfidf_classifiers,
    compute_embedding_training_history,
)
from tidewell.operators.text.stages import (
    CatalogCleaner,
    SubwordEmbedder,
    TermWeigher,
    WordEmbedder,
)
from tidewell.operators.text.tfidf import (
    VOCABULARY_SCHEMA,
    NaiveBayes,
    fit_vocabulary,
    build_term_index,
    compute_tfidf_weights,
    with_term_counts,
)
from tidewell.runtime import map_concurrently, materialize, new_scratch_path
from tidewell.sources.files import read_table, store, write_reports, write_table
from tidewell.sources.models import Stage
from tidewell.sources.tables import load, load_word_list
from tidewell.streaming.inbox import backfill, make_range_splitter, read_inbox
from tidewell.streaming.products import Categoriser, append_predictions

KEY = "product_id"
LABELLED_FILTER = "label is not null"


def build_cleaner(spark: SparkSession, data_dir: str) -> CatalogCleaner:
    """Build the text cleaning stage from the stop word and lemma lists in ``data_dir``."""
    return CatalogCleaner(
        KEY,
        load_word_list(spark, data_dir, "stop"),
        load_word_list(spark, data_dir, "lemma", "lemma"),
    )


def _load_cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_cleaner(spark, data_dir).transform(
        load(spark, data_dir, "product_texts", spread=True)
    )


def split_texts(texts: DataFrame, splits: Mapping[str, Fraction]) -> DataFrame:
    """Split the labelled texts, stratified by label, and assign unlabelled texts to the ``new`` split."""
    unlabelled = texts.filter("label is null").withColumn("split", F.lit("new"))
    return random_split(
        texts.filter(LABELLED_FILTER), KEY, splits, ["label"]
    ).unionByName(unlabelled)


def build_word_embedder(spark: SparkSession, data_dir: str) -> WordEmbedder:
    """Build the stage that embeds cleaned texts using the word vectors in ``data_dir``."""
    return WordEmbedder(
        KEY, load(spark, data_dir, "word_vectors").filter("kind = 'word'")
    )


def build_subword_embedder(spark: SparkSession, data_dir: str) -> SubwordEmbedder:
    """Build the stage that embeds cleaned texts using the word and n-gram vectors in ``data_dir``."""
    return SubwordEmbedder(KEY, load(spark, data_dir, "word_vectors"))


def _build_tfidf_features(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return TF-IDF features for all texts and the vocabulary, fitted on labelled texts and written to ``folder``."""
    texts = materialize(with_term_counts(_load_cleaned_texts(spark, data_dir)))
    vocabulary = store(
        fit_vocabulary(texts.filter(LABELLED_FILTER)), f"{folder}/vocabulary"
    )
    return compute_tfidf_weights(texts, KEY, build_term_index(vocabulary)), vocabulary


def _fit_naive_bayes(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, NaiveBayes]:
    features, vocabulary = _build_tfidf_features(spark, data_dir, folder)
    return features, NaiveBayes.fit(features.filter(LABELLED_FILTER), vocabulary)


def product_text_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and lemmatise each description, keeping at most 100 words, and write the result."""
    return store(
        _load_cleaned_texts(spark, data_dir),
        f"{out_dir or new_scratch_path(spark)}/clean_products",
    )


def product_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled products 70/15/15, stratified by category, and add index and one-hot label encodings."""
    labelled = (
        load(spark, data_dir, "product_texts")
        .dropna(subset=["label", "text"])
        .select(KEY, "label")
    )
    split_df = random_split(labelled, KEY, HOLDOUT_70_15_15, ["label"])
    encoded = encode_labels(split_df, get_distinct_labels(labelled), one_hot=True)
    return encoded.select(KEY, "label", "label_index", "one_hot", "split")


def product_tfidf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write a 5,000-term vocabulary from labelled products, then compute TF-IDF weights for all products."""
    features, _ = _build_tfidf_features(
        spark, data_dir, out_dir or new_scratch_path(spark)
    )
    # Use inline_outer so that Spark does not recompute the weights just to filter out empty rows.
    return (
        features.select(KEY, F.inline_outer("weights"))
        .dropna(subset="term")
        .drop("index")
    )


def product_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the TF-IDF features of labelled products and classify all products."""
    features, model = _fit_naive_bayes(spark, data_dir, new_scratch_path(spark))
    return model.predict(features, KEY)


def product_classifier_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all products with three TF-IDF classifiers and write each model's validation and test metrics."""
    out_dir = out_dir or new_scratch_path(spark)
    texts = split_texts(product_text_clean(spark, data_dir, out_dir), HOLDOUT_70_15_15)
    predictions = store(compare_tfidf_classifiers(texts, KEY), f"{out_dir}/predictions")
    held_out = predictions.filter("split in ('validation', 'test')")
    write_reports(
        out_dir,
        **metrics.evaluation_tables(
            held_out, get_distinct_labels(texts), ["model", "split"]
        ),
    )
    return predictions


def save_product_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit naive Bayes on all labelled products and save it with its vocabulary and word lists.

    The ``version`` table holds a hash of the training data and word lists. It is written last to mark a complete save.
    """
    word_lists = load(spark, data_dir, "lookups").filter(
        "list_name in ('stop', 'lemma')"
    )
    sources = [
        load(spark, data_dir, "product_texts").filter(LABELLED_FILTER),
        word_lists,
    ]
    hashes = append(
        df.selectExpr("cast(xxhash64(*) as decimal(20)) as hash") for df in sources
    )
    version = hashes.selectExpr("hex(xxhash64(sum(hash))) as version")
    write_table(version.limit(0), f"{model_dir}/version")
    _, model = _fit_naive_bayes(spark, data_dir, model_dir)
    model.save(model_dir)
    write_table(word_lists, f"{model_dir}/lookups.parquet")
    write_table(version, f"{model_dir}/version")


def load_product_model(spark: SparkSession, model_dir: str) -> Categoriser:
    """Load a saved model as a pipeline that cleans, vectorises and classifies raw products."""
    cleaner = build_cleaner(spark, model_dir)
    model = NaiveBayes.load(spark, model_dir)
    tfidf = TermWeigher(
        KEY, read_table(spark, f"{model_dir}/vocabulary", VOCABULARY_SCHEMA)
    )
    (version,) = read_table(
        spark, f"{model_dir}/version", "version string"
    ).first() or [None]
    if version is None:
        raise ValueError(
            f"The saving of {model_dir} was interrupted. Fit the model again."
        )
    return Categoriser(
        version,
        lambda products: model.predict(
            tfidf.transform(cleaner.transform(products)), KEY
        ),
    )


def follow_products(
    spark: SparkSession, inbox: str, out_dir: str, model: Categoriser | None = None
) -> DataFrame:
    """Classify new products in ``<inbox>/product_texts``, using the model in ``<out_dir>/model`` by default.

    Each model version has its own output table, so all products in the inbox are rescored when the version changes.
    """
    model = model or load_product_model(spark, f"{out_dir}/model")
    return append_predictions(
        read_inbox(spark, inbox, "product_texts"), model, out_dir
    ).read()


def product_scoring_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a model, then backfill the streaming predictions by replaying the stored products."""
    out_dir = out_dir or new_scratch_path(spark)
    save_product_model(spark, data_dir, f"{out_dir}/model")
    streaming_job = partial(
        follow_products, model=load_product_model(spark, f"{out_dir}/model")
    )
    return backfill(
        spark,
        data_dir,
        out_dir,
        streaming_job,
        product_texts=make_range_splitter(F.col(KEY)),
    )


def product_word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each product as the mean vector of its in-vocabulary words."""
    return build_word_embedder(spark, data_dir).transform(
        _load_cleaned_texts(spark, data_dir)
    )


def product_subword_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each product using character n-gram vectors, which also cover out-of-vocabulary words."""
    return build_subword_embedder(spark, data_dir).transform(
        _load_cleaned_texts(spark, data_dir)
    )


def _run_embedding_classifier(
    spark: SparkSession, data_dir: str, out_dir: str, embedder: Stage
) -> DataFrame:
    texts = materialize(
        embedder.transform(
            split_texts(product_text_clean(spark, data_dir, out_dir), HOLDOUT_70_30)
        )
    )
    predictions = store(classify_embeddings(texts, KEY), f"{out_dir}/predictions")
    write_reports(
        out_dir,
        **metrics.evaluation_tables(
            predictions.filter("split = 'test'"), get_distinct_labels(predictions)
        ),
    )
    return predictions


def product_word_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify all products with a neural network on mean word embeddings and write its test metrics."""
    return _run_embedding_classifier(
        spark,
        data_dir,
        out_dir or new_scratch_path(spark),
        build_word_embedder(spark, data_dir),
    )


def product_subword_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify all products with a neural network on subword embeddings and write its test metrics."""
    return _run_embedding_classifier(
        spark,
        data_dir,
        out_dir or new_scratch_path(spark),
        build_subword_embedder(spark, data_dir),
    )


def product_network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both networks' loss and accuracy over ten epochs, on the training rows and a 20% validation split."""
    train_df = materialize(
        split_texts(
            materialize(_load_cleaned_texts(spark, data_dir)), HOLDOUT_70_30
        ).filter("split = 'train'")
    )
    embedders = {
        "word": build_word_embedder(spark, data_dir),
        "subword": build_subword_embedder(spark, data_dir),
    }

    def compute_history(embedder: Stage) -> DataFrame:
        return compute_embedding_training_history(
            materialize(embedder.transform(train_df)), KEY
        )

    return union_with_source(
        dict(
            zip(embedders, map_concurrently(spark, compute_history, embedders.values()))
        ),
        "model",
    )


JOBS = [
    product_text_clean,
    product_stratified_split,
    product_tfidf,
    product_naive_bayes,
    product_classifier_comparison,
    follow_products,
    product_scoring_stream,
    product_word_embeddings,
    product_subword_embeddings,
    product_word_network,
    product_subword_network,
    product_network_history,
]
