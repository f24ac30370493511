"""Multi-class text classifiers: linear models on TF-IDF weights and neural networks on embeddings."""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import union_with_source
from tidewell.operators.learning.examples import held_out, prepared
from tidewell.operators.learning.networks import (
    NetworkSettings,
    fit_network,
    evaluate_networks,
    train_by_passes,
)
from tidewell.operators.splits import HOLDOUT_80_20, random_split
from tidewell.operators.tables import get_distinct_labels, encode_labels, project
from tidewell.operators.text.linear import (
    SolverSettings,
    TfidfTrainingSet,
    fit_multinomial,
    fit_one_vs_rest,
    term_examples,
)
from tidewell.operators.text.stages import LabelChooser, NetworkScorer, TermWeigher
from tidewell.operators.text.tfidf import (
    NaiveBayes,
    fit_vocabulary,
    build_term_index,
    compute_tfidf_weights,
    with_term_counts,
)
from tidewell.runtime import (
    map_concurrently,
    drop_materialized,
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from tidewell.sources.models import Stage

EMBEDDING_NETWORK_SETTINGS = NetworkSettings(
    hidden=(512, 256),
    dropout=0.5,
    passes=10,
    epochs_per_pass=1,
    batch_size=32,
    learning_rate=0.001,
)
HISTORY_SCHEMA = (
    "epoch int, n_fit bigint, n_validation bigint, train_loss double, train_accuracy double, "
    "validation_loss double, validation_accuracy double"
)


def compare_tfidf_classifiers(
    texts: DataFrame, key: str, c: float = 1.0, max_iterations: int = 500
) -> DataFrame:
    """Fit naive Bayes, logistic regression and a linear SVM on the train ``split``, and score all rows with each."""
    is_train = F.col("split") == "train"
    texts = materialize(with_term_counts(texts))
    solver = SolverSettings(c, max_passes=max_iterations)
    vocabulary = materialize(fit_vocabulary(texts.filter(is_train)))
    tfidf_df = materialize(
        compute_tfidf_weights(texts, key, build_term_index(vocabulary))
    )
    with term_examples(tfidf_df.filter(is_train), key, vocabulary) as examples:
        models = {
            "naive_bayes": lambda: NaiveBayes.fit(
                tfidf_df.filter(is_train), vocabulary
            ).predict(tfidf_df, key),
            "logistic": lambda: PipelineModel(
                fit_multinomial(examples, solver)
            ).transform(tfidf_df),
            "linear_svm": lambda: PipelineModel(
                fit_one_vs_rest(examples, solver)
            ).transform(tfidf_df),
        }
        predictions = dict(
            zip(models, run_concurrently(texts.sparkSession, *models.values()))
        )
    columns = [key, "split", "label", "prediction"]
    return union_with_source(
        {name: df.select(columns) for name, df in predictions.items()}, "model"
    )


def fit_tfidf_pipelines(
    train_df: DataFrame,
    key: str,
    fit_functions: Sequence[Callable[[TfidfTrainingSet], list[Stage]]],
) -> list[list[Stage]]:
    """Fit several models on a shared vocabulary; return each pipeline's stages from ``clean_text`` to ``prediction``."""
    term_counts = materialize(with_term_counts(train_df))
    tfidf_stage = TermWeigher(key, materialize(fit_vocabulary(term_counts)))
    tfidf_df = materialize(tfidf_stage.weigh_counts(term_counts))
    drop_materialized(term_counts)
    with term_examples(tfidf_df, key, tfidf_stage.vocabulary) as examples:
        pipelines = map_concurrently(
            train_df.sparkSession,
            lambda fit: [tfidf_stage, *fit(examples)],
            fit_functions,
        )
    drop_materialized(tfidf_df)
    return pipelines


def fit_embedding_network(
    train_df: DataFrame,
    key: str,
    settings: NetworkSettings = EMBEDDING_NETWORK_SETTINGS,
) -> list[Stage]:
    """Fit a network and return its stages from ``embedding`` to ``prediction``. Requires at least one labelled row."""
    labels = get_distinct_labels(train_df)
    encoded = project(
        encode_labels(train_df, labels),
        {"id": key, "label": "label_index", "features": "embedding"},
    )
    with prepared(held_out(encoded)) as examples:
        network = fit_network(examples, settings, len(labels))[0]
    return [
        NetworkScorer.of(train_df.sparkSession, network),
        LabelChooser(labels, "probabilities"),
    ]


def classify_embeddings(
    texts: DataFrame, key: str, settings: NetworkSettings = EMBEDDING_NETWORK_SETTINGS
) -> DataFrame:
    """Fit a network on the ``embedding`` of the train ``split``; predict a label and its probability for every row."""
    train_df = texts.filter("split = 'train'")
    if train_df.isEmpty():
        return texts.selectExpr(
            key,
            "split",
            "label",
            "string(null) as prediction",
            "double(null) as probability",
        )
    predictions = PipelineModel(
        fit_embedding_network(train_df, key, settings)
    ).transform(texts)
    return predictions.select(
        key,
        "split",
        "label",
        "prediction",
        F.array_max("probabilities").alias("probability"),
    )


def compute_embedding_training_history(
    train_df: DataFrame,
    key: str,
    settings: NetworkSettings = EMBEDDING_NETWORK_SETTINGS,
) -> DataFrame:
    """Fit the network on an 80/20 split of ``train_df``; return training and validation loss and accuracy per pass."""
    labels = get_distinct_labels(train_df)
    encoded = project(
        encode_labels(train_df, labels),
        {"id": key, "label": "label_index", "features": "embedding"},
    )
    with prepared(
        held_out(
            random_split(encoded, "id", HOLDOUT_80_20, seed=1),
            F.col("split") == "train",
        )
    ) as examples:
        snapshots = (
            train_by_passes(examples, settings, len(labels))
            if examples.training_size(0)
            else []
        )
        metrics = evaluate_networks(examples, [networks[0] for networks in snapshots])
    history = [
        (epoch, train.n_rows, val.n_rows, *train[1:], *val[1:])
        for epoch, (train, val) in enumerate(metrics, 1)
    ]
    return create_local_dataframe(train_df.sparkSession, history, HISTORY_SCHEMA)
