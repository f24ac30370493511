"""Entity extraction and intent classification for user messages."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrays import argmax, evaluate_once, empty_if_null
from tidewell.functions.documents import parse_json_object
from tidewell.functions.strings import character_ngrams, find_all, words
from tidewell.operators.convergence import warn_not_converged
from tidewell.operators.learning.examples import shuffled, task_count
from tidewell.operators.tables import decode_labels, get_distinct_labels, encode_labels
from tidewell.runtime import materialize_with_count, parallelism

ENTITY_ANNOTATION_PATTERN = r"\[([^\[\]]*)\]\(([^()]*)\)"
FALLBACK_INTENT = "fallback"
MIN_CONFIDENCE = 0.3
MIN_CONFIDENCE_MARGIN = 0.1
N_FEATURES = 1 << 14
TYPICAL_FEATURES_PER_MESSAGE = 150


def is_payload() -> Column:
    """Return whether a message is a button payload rather than typed text."""
    return F.col("text").startswith("/")


def plain_text() -> Column:
    """Replace each ``[value](entity)`` annotation with its value. Return null for ``/intent{json}`` payloads."""
    return F.when(
        ~is_payload(), F.regexp_replace("text", ENTITY_ANNOTATION_PATTERN, "$1")
    )


def payload_intent() -> Column:
    """Extract the intent name from a button payload."""
    return F.when(is_payload(), F.substring_index(F.substr("text", F.lit(2)), "{", 1))


def extract_entities() -> Column:
    """Extract (``name``, ``value``) structs, in order, from named annotations or a payload's string fields."""

    def build_entity(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), value.alias("value"))

    annotations = F.zip_with(
        find_all("text", ENTITY_ANNOTATION_PATTERN, 2),
        find_all("text", ENTITY_ANNOTATION_PATTERN, 1),
        build_entity,
    )
    fields = F.map_entries(
        parse_json_object(
            F.regexp_substr("text", F.lit(r"(?s)\{.*")), "map<string, variant>"
        )
    )
    string_fields = F.filter(
        fields, lambda field: F.schema_of_variant(field.value) == "STRING"
    )
    payload_entities = F.transform(
        string_fields, lambda field: build_entity(field.key, field.value.cast("string"))
    )
    annotated_entities = F.filter(
        annotations, lambda annotation: annotation["name"] != ""
    )
    return empty_if_null(
        F.when(is_payload(), payload_entities).otherwise(annotated_entities)
    )


def entity_values(name: Column | str) -> Column:
    """Return a message's values for the given entity, in order."""
    return F.filter(extract_entities(), lambda entity: entity["name"] == name)["value"]


def _with_features(messages: DataFrame) -> DataFrame:
    """Add hashed term frequencies for the lowercased words in ``plain_text`` and their character 1- to 4-grams."""
    text = F.lower("plain_text")
    tokens = F.concat(
        F.transform(words(text), lambda word: F.concat(F.lit(" "), word)),
        character_ngrams(text, 1, 4),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
    )
    return hashing_tf.transform(messages.withColumn("tokens", tokens)).drop("tokens")


def classify_intents(
    training: DataFrame, messages: DataFrame, max_iterations: int = 200
) -> DataFrame:
    """Train on ``plain_text`` and ``label``, then predict each message's intent, falling back on low confidence."""
    texts, n_texts = materialize_with_count(
        training.groupBy("label", "plain_text").count()
    )
    labels = get_distinct_labels(texts)
    scored = messages.withColumn("p", F.lit([1.0] * len(labels)).cast("array<double>"))
    if len(labels) > 1:
        examples = _with_features(
            encode_labels(texts, labels).withColumn(
                "id", F.struct("label", "plain_text")
            )
        )
        estimator = LogisticRegression(
            labelCol="label_index", weightCol="count", family="multinomial", tol=1e-3
        )
        with shuffled(
            examples, task_count(n_texts, TYPICAL_FEATURES_PER_MESSAGE)
        ) as cached:
            model = estimator.setRegParam(0.1).setMaxIter(max_iterations).fit(cached)
        if model.summary.totalIterations >= max_iterations:
            warn_not_converged("The intent classifier", max_iterations=max_iterations)
        # Repartition for parallelism, since scoring costs far more than the shuffle.
        repartitioned = messages.repartition(parallelism(messages.sparkSession))
        scored = model.transform(_with_features(repartitioned)).withColumn(
            "p", evaluate_once(vector_to_array("probability"))
        )
    predictions = scored.select(
        *messages.columns,
        argmax("p").alias("top_intent"),
        F.array_max("p").alias("confidence"),
        F.expr("coalesce(get(sort_array(p, false), 1), 0D) as runner_up"),
    )
    is_confident = F.expr(
        f"confidence >= {MIN_CONFIDENCE}D and confidence - runner_up >= {MIN_CONFIDENCE_MARGIN}D"
    )
    decoded = decode_labels(predictions, labels, "top_intent")
    return decoded.withColumn(
        "intent", F.when(is_confident, F.col("top_intent")).otherwise(FALLBACK_INTENT)
    )
