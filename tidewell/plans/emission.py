"""Jobs that classify country-years as high or low emitters from per-capita electricity by source."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import metrics
from tidewell.operators.joins import union_with_source
from tidewell.operators.learning import selection
from tidewell.operators.learning.boosting import fit_adaboost
from tidewell.operators.learning.examples import (
    assign_cv_runs,
    build_examples,
    held_out,
    prepared,
)
from tidewell.operators.learning.linear import Penalty, fit_logistic
from tidewell.operators.learning.neighbours import SearchSettings, nearest_neighbours
from tidewell.operators.learning.networks import ACTIVATIONS, NetworkSettings
from tidewell.operators.learning.trees import Pruning, tree_rules
from tidewell.operators.splits import (
    HOLDOUT_80_20,
    random_split,
    assign_stratified_folds,
)
from tidewell.plans.energy import CLASS_FEATURES, class_features
from tidewell.runtime import (
    map_concurrently,
    create_local_dataframe,
    materialize,
    new_scratch_path,
)
from tidewell.sources.files import store, write_reports
from tidewell.sources.tables import read_stored_stage

LABELS = [0, 1]
N_FOLDS = 5
REPORTED_MODELS = ["gaussian_nb", "knn"]

# Ten training sizes from 30% to 100%.
LEARNING_CURVE_FRACTIONS = [Fraction(27 + 7 * step, 90) for step in range(10)]

PENALTY_GRID = {"none": Penalty(l1=0, l2=0)} | {
    f"{name}:{c}": Penalty(l1=l1_ratio / c, l2=(1 - l1_ratio) / c)
    for name, l1_ratio in {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}.items()
    for c in (0.01, 0.1, 1, 10, 100)
}
NETWORK_GRID = {
    "-".join(map(str, hidden)): NetworkSettings(hidden)
    for hidden in [(50,), (100,), (50, 50), (100, 50)]
}
WIDE_NETWORK_GRID = {
    f"{architecture}:{activation}:{l2}": replace(
        settings, activation=activation, l2=l2, weight_decay=0.0
    )
    for architecture, settings in NETWORK_GRID.items()
    for activation in ACTIVATIONS
    for l2 in (0.0001, 0.001, 0.01)
}

BOOSTING_SCHEMA = (
    "round int, feature string, threshold double, left_label int, right_label int, "
    "error double, alpha double, accuracy double"
)


def _packed(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "row_id as id", "label", f"array({', '.join(CLASS_FEATURES)}) as features"
    )


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _packed(class_features(spark, data_dir))


def _make_cv_splits(rows: DataFrame) -> DataFrame:
    return assign_cv_runs(assign_stratified_folds(rows, ["id"], ["label"], N_FOLDS))


def _make_holdout_split(rows: DataFrame) -> DataFrame:
    return held_out(
        random_split(rows, "id", HOLDOUT_80_20, ["label"]), F.col("split") == "train"
    )


def _rename_id_to_row_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "row_id")


def _with_split_name(predictions: DataFrame) -> DataFrame:
    renamed = predictions.withColumnsRenamed({"id": "row_id", "fold": "split"})
    return renamed.withColumn("split", F.expr("if(split < 0, 'train', 'test')"))


def _predict_out_of_fold(
    spark: SparkSession, data_dir: str, models: list[str], pruning: Pruning
) -> DataFrame:
    with prepared(_make_cv_splits(_rows(spark, data_dir))) as examples:
        return selection.predict_with(examples, models, pruning)


def _predict_out_of_fold_uncached(
    spark: SparkSession, data_dir: str, models: list[str]
) -> DataFrame:
    return selection.predict_with(
        build_examples(_make_cv_splits(_rows(spark, data_dir))), models
    )


def emission_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold Gaussian naive Bayes predictions over five stratified folds."""
    return _rename_id_to_row_id(
        _predict_out_of_fold_uncached(spark, data_dir, ["gaussian_nb"]).drop("model")
    )


def emission_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from exact k-nearest neighbours (k=5)."""
    examples = build_examples(_make_cv_splits(_rows(spark, data_dir)))
    return _rename_id_to_row_id(metrics.with_prediction(nearest_neighbours(examples)))


def emission_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate k-NN predictions (k=5), probing other cells within half the exact search radius."""
    examples = build_examples(_make_cv_splits(_rows(spark, data_dir)))
    predictions = metrics.with_prediction(
        nearest_neighbours(examples, SearchSettings(reach=0.5, decimals=18))
    )
    return _rename_id_to_row_id(predictions.drop("probability"))


def emission_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pruning: Pruning = Pruning(),
) -> DataFrame:
    """Return out-of-fold random forest predictions and write per-fold accuracy and the confusion matrix."""
    predictions = _predict_out_of_fold(
        spark, data_dir, ["random_forest"], pruning
    ).drop("model")
    write_reports(
        out_dir or new_scratch_path(spark),
        fold_accuracy=metrics.accuracy(predictions, ["fold"]),
        confusion_matrix=metrics.confusion(predictions, LABELS),
    )
    return _rename_id_to_row_id(predictions)


def emission_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold confusion matrices for naive Bayes and k-NN."""
    predictions = _predict_out_of_fold_uncached(spark, data_dir, REPORTED_MODELS)
    matrices = {
        name: metrics.confusion(predictions.filter(F.col("model") == name), LABELS)
        for name in REPORTED_MODELS
    }
    return union_with_source(matrices, "model")


def emission_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-fold precision, recall, F1 and accuracy for naive Bayes and k-NN."""
    return metrics.class_report(emission_confusion_matrix(spark, data_dir), ["model"])


def emission_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold ROC and precision-recall curves for naive Bayes and k-NN."""
    return metrics.threshold_curve(
        _predict_out_of_fold_uncached(spark, data_dir, REPORTED_MODELS), ["model"]
    )


def emission_cross_validation(
    spark: SparkSession, data_dir: str, pruning: Pruning = Pruning()
) -> DataFrame:
    """Compare the accuracy of eight classifiers using stratified five-fold cross-validation."""
    return metrics.fold_accuracies(
        _predict_out_of_fold(spark, data_dir, list(selection.CLASSIFIERS), pruning),
        ["model"],
    )


def emission_model_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate per-fold accuracy across classifiers to guide ensemble selection."""
    return metrics.model_correlation(
        materialize(emission_cross_validation(spark, data_dir))
    )


def emission_classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pruning: Pruning = Pruning(),
) -> DataFrame:
    """Train eight classifiers on a stratified 80/20 split of the stored features and write evaluation reports."""
    out_dir = out_dir or new_scratch_path(spark)
    features = read_stored_stage(spark, data_dir, "class_features")
    features = features or store(
        class_features(spark, data_dir), f"{out_dir}/class_features"
    )
    with prepared(_make_holdout_split(_packed(features))) as examples:
        predictions = materialize(
            _with_split_name(selection.predict_with(examples, pruning=pruning))
        )
    test_predictions = predictions.filter("split = 'test'")
    write_reports(
        out_dir,
        accuracy=metrics.accuracy(predictions, ["model", "split"]),
        confusion_matrix=metrics.confusion(test_predictions, LABELS, ["model"]),
        threshold_curves=metrics.threshold_curve(test_predictions, ["model"]),
    )
    return predictions


def emission_soft_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ensemble a kernel model and a neural network by soft voting, writing test curves and cross-validated accuracy."""
    rows = _rows(spark, data_dir)

    def predict_ensemble(split_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        with prepared(split_fn(rows)) as examples:
            return selection.soft_vote(examples)

    holdout_predictions, cv_predictions = map_concurrently(
        spark, predict_ensemble, [_make_holdout_split, _make_cv_splits]
    )
    test_predictions = _with_split_name(holdout_predictions).filter("split = 'test'")
    write_reports(
        out_dir or new_scratch_path(spark),
        accuracy=metrics.accuracy(test_predictions),
        threshold_curves=metrics.threshold_curve(test_predictions, ["model"]),
        fold_accuracy=metrics.fold_accuracies(cv_predictions, ["model"]),
    )
    return _with_split_name(holdout_predictions).drop("model")


def _tune_hyperparameters(
    rows: DataFrame,
    penalties: Mapping[str, Penalty],
    networks: Mapping[str, NetworkSettings],
    out_dir: str | None,
) -> DataFrame:
    spark = rows.sparkSession
    with prepared(_make_cv_splits(rows)) as examples:
        results, best_models = selection.grid_search(examples, penalties, networks)
    model_rows = [
        (*key, [layer.tolist() for layer in model.layers])
        for key, model in best_models.items()
    ]
    schema = "model string, setting string, layers array<array<array<double>>>"
    write_reports(
        out_dir or new_scratch_path(spark),
        best_models=create_local_dataframe(spark, model_rows, schema),
    )
    return results


def emission_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune logistic regression and a neural network on five folds and save the best of each, refitted on all rows."""
    return _tune_hyperparameters(
        _rows(spark, data_dir), PENALTY_GRID, NETWORK_GRID, out_dir
    )


def emission_network_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune a neural network's ``layers:activation:penalty`` on five folds and save the best, refitted on all rows."""
    return _tune_hyperparameters(_rows(spark, data_dir), {}, WIDE_NETWORK_GRID, out_dir)


def emission_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes learning curve: training and validation F1 by training set size."""
    return selection.learning_curve(
        _make_cv_splits(_rows(spark, data_dir)),
        len(CLASS_FEATURES),
        N_FOLDS,
        LEARNING_CURVE_FRACTIONS,
    )


def emission_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2 logistic regression on all rows and return its coefficients, or no rows if either class is missing."""
    with prepared(held_out(_rows(spark, data_dir))) as examples:
        has_both_classes = all(examples.training_size(0, label) for label in LABELS)
        weights = fit_logistic(examples)[0].weights if has_both_classes else []
    return create_local_dataframe(
        spark,
        zip([*CLASS_FEATURES, "intercept"], weights),
        "term string, coefficient double",
    )


def emission_decision_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pruning: Pruning = Pruning(),
) -> DataFrame:
    """Fit a decision tree on all rows, save it and return its rules as a table of nodes."""
    with prepared(held_out(_rows(spark, data_dir))) as examples:
        return tree_rules(
            examples,
            CLASS_FEATURES,
            f"{out_dir or new_scratch_path(spark)}/decision_tree",
            pruning,
        )


def emission_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost with 50 stumps on all rows and return each round's stump, error, weight and ensemble accuracy."""
    with prepared(held_out(_rows(spark, data_dir))) as examples:
        models = fit_adaboost(examples).values()
    stumps = [
        (round_number, CLASS_FEATURES[stump.feature], *stump[1:], accuracy)
        for model in models
        for round_number, (stump, accuracy) in enumerate(
            zip(model.stumps, model.accuracies), start=1
        )
    ]
    return create_local_dataframe(spark, stumps, BOOSTING_SCHEMA)


JOBS = [
    emission_gaussian_nb,
    emission_knn,
    emission_knn_approx,
    emission_random_forest,
    emission_confusion_matrix,
    emission_class_report,
    emission_threshold_curves,
    emission_cross_validation,
    emission_model_correlation,
    emission_classifier_comparison,
    emission_soft_vote,
    emission_grid_search,
    emission_network_search,
    emission_learning_curve,
    emission_logistic,
    emission_decision_tree,
    emission_adaboost,
]
