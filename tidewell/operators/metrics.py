"""Classification metrics computed from ``label``, ``prediction`` and ``probability`` columns.

``keys`` lists the grouping columns that identify a model, split or fold, so all are evaluated in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidewell.functions.arrays import collect_in_order, total
from tidewell.operators.ordering import running_totals
from tidewell.runtime import materialize

CLASS_MEASURES = ["precision", "recall", "f1"]


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a binary ``prediction`` that is 1 when the positive-class ``probability`` exceeds 0.5."""
    return scored_df.withColumn("prediction", F.expr("int(probability > 0.5)"))


def accuracy(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count and accuracy for each group."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.expr("avg(int(label = prediction)) as accuracy")
    )


def binary_summary(scored_df: DataFrame, positive_weight: float = 1.0) -> DataFrame:
    """Return the mean weighted cross-entropy, and positive-class precision and recall at a 0.5 threshold."""
    log_loss = "-ln(greatest(if(label = 1, probability, 1 - probability), 1e-15))"
    true_positives = "count_if(label = 1 and probability >= 0.5)"
    return scored_df.selectExpr(
        f"avg(if(label = 1, {positive_weight}D, 1) * {log_loss}) as loss",
        f"try_divide({true_positives}, count_if(probability >= 0.5)) as precision",
        f"try_divide({true_positives}, count_if(label = 1)) as recall",
    )


def fold_accuracies(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each fold's accuracy, with the unweighted mean and population standard deviation across folds."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return accuracy(scored_df, [*keys, "fold"]).withColumns(
        {
            "mean_accuracy": F.avg("accuracy").over(window),
            "std_accuracy": F.stddev_pop("accuracy").over(window),
        }
    )


def confusion(
    scored_df: DataFrame, labels: Sequence, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix in long format, including zero counts for unobserved pairs of ``labels``."""
    known_labels = F.lit(list(labels)).cast(
        ArrayType(scored_df.schema["label"].dataType)
    )
    empty_cells = "flatten(transform(known, a -> transform(known, b -> struct(a as label, b as prediction, 0L as n))))"
    return (
        scored_df.groupBy(*keys, "label", "prediction")
        .agg(F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("label", "prediction", "n")).alias("cells"),
            known_labels.alias("known"),
        )
        .selectExpr(*keys, f"inline(concat(cells, {empty_cells}))")
        .groupBy(*keys, "label", "prediction")
        .agg(F.sum("n").alias("n_rows"))
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _class_scores(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class metrics, counting each cell once for its true class and once for its predicted class."""
    unpivot_expr = "stack(2, label, n_rows, 0L, prediction, 0L, n_rows) as (entry, actual, predicted)"
    by_class = confusion_df.selectExpr("*", unpivot_expr).groupBy(
        *keys, F.expr("string(entry) as entry")
    )
    tp = F.expr("sum(if(label = prediction, actual, 0))")
    actual = F.sum("actual")
    predicted = F.sum("predicted")
    return by_class.agg(
        _safe_divide(tp, predicted).alias("precision"),
        _safe_divide(tp, actual).alias("recall"),
        _safe_divide(2 * tp, actual + predicted).alias("f1"),
        actual.alias("support"),
        tp.alias("hits"),
    )


def class_report(confusion_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1 from a confusion matrix, with macro and weighted averages.

    Metrics with a zero denominator are reported as 0.
    """

    def build_average(name: str, weight: Column) -> Column:
        means = [
            _safe_divide(F.sum(weight * F.col(metric)), F.sum(weight)).alias(metric)
            for metric in CLASS_MEASURES
        ]
        return F.struct(
            F.lit(name).alias("entry"), *means, F.sum("support").alias("support")
        )

    per_class = F.collect_list(F.struct("entry", *CLASS_MEASURES, "support"))
    averages = F.array(
        build_average("macro", F.lit(1)), build_average("weighted", F.col("support"))
    )
    return (
        _class_scores(confusion_df, keys)
        .groupBy(*keys)
        .agg(
            F.concat(per_class, averages).alias("entries"),
            _safe_divide(F.sum("hits"), F.sum("support")).alias("accuracy"),
        )
        .select(*keys, F.inline("entries"), "accuracy")
    )


def evaluation_tables(
    scored_df: DataFrame, labels: Sequence, keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the accuracy, confusion matrix and classification report for holdout predictions."""
    confusion_df = confusion(scored_df, labels, keys)
    return {
        "accuracy": accuracy(scored_df, keys),
        "confusion_matrix": confusion_df,
        "class_report": class_report(confusion_df, keys),
    }


def threshold_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves using each distinct probability as a threshold, highest first.

    ``auc`` uses the trapezoidal rule and ``average_precision`` a stepwise sum; both repeat on every row of a group.
    """
    counts_df = scored_df.groupBy(*keys, F.col("probability").alias("threshold")).agg(
        F.expr("count_if(label = 1) as hits"), F.expr("count_if(label = 0) as misses")
    )
    sum_exprs = {"position": F.lit(1), "tp": F.col("hits"), "fp": F.col("misses")}
    points_df = materialize(
        running_totals(counts_df, keys, [F.desc("threshold")], sum_exprs)
    )
    areas_df = points_df.groupBy(*keys).agg(
        F.expr("sum(hits) as positives"),
        F.expr("sum(misses) as negatives"),
        F.expr(
            "try_divide(sum(misses * (tp - hits / 2)), double(sum(hits)) * sum(misses)) as auc"
        ),
        F.expr(
            "try_divide(sum(hits * (tp / (tp + fp))), sum(hits)) as average_precision"
        ),
    )
    rate_exprs = [
        "try_divide(tp, positives) as tpr",
        "try_divide(fp, negatives) as fpr",
        "tp / (tp + fp) as precision",
    ]
    return points_df.join(materialize(areas_df), list(keys)).selectExpr(
        *keys,
        "position",
        "threshold",
        "tp",
        "fp",
        *rate_exprs,
        "auc",
        "average_precision",
    )


def model_correlation(folds_df: DataFrame) -> DataFrame:
    """Return the Pearson correlation of ``fold_accuracies`` for each ordered model pair; null if either is constant."""
    model_window = Window.partitionBy("model")
    is_constant = F.min("accuracy").over(model_window) == F.max("accuracy").over(
        model_window
    )
    centred_df = folds_df.withColumn(
        "offset", F.when(~is_constant, F.col("accuracy") - F.col("mean_accuracy"))
    )
    left_df, right_df = (
        centred_df.selectExpr("fold", f"struct(model, accuracy, offset) as {side}")
        for side in "ab"
    )

    def sum_products(left: str, right: str) -> Column:
        # Sum in fold order so the matrix is exactly symmetric despite floating-point rounding.
        return total(
            collect_in_order(F.expr(f"{left}.offset * {right}.offset"), "fold")
        )

    return (
        left_df.join(right_df, "fold")
        .groupBy(*(F.col(f"{side}.model").alias(f"model_{side}") for side in "ab"))
        .agg(
            *(
                collect_in_order(f"{side}.accuracy", "fold").alias(f"accuracies_{side}")
                for side in "ab"
            ),
            (
                sum_products("a", "b")
                / F.sqrt(sum_products("a", "a") * sum_products("b", "b"))
            ).alias("r"),
        )
    )


def summarize_epochs(batch_log_df: DataFrame) -> DataFrame:
    """Average batch metrics per epoch, unweighted, and flag the earliest epoch with the lowest validation loss."""
    epochs_df = batch_log_df.groupBy("epoch").agg(
        F.expr("avg(loss) filter (where phase = 'train') as train_loss"),
        F.expr("avg(loss) filter (where phase = 'validation') as validation_loss"),
        F.expr(
            "avg(accuracy) filter (where phase = 'validation') as validation_accuracy"
        ),
    )
    best_epoch = epochs_df.selectExpr(
        "min_by(epoch, (validation_loss, epoch))"
    ).scalar()
    return epochs_df.withColumn("is_best", F.col("epoch") == best_epoch)
