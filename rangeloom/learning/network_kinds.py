"""Classification of networks as residential, mobile, business or hosting, based on traffic."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, pmod, sqrt, transform, xxhash64

from rangeloom.functions import log_fields
from rangeloom.functions.columns import evaluate_once, integer_divide
from rangeloom.learning.profiles import repartition_for_training, compute_feature_shares
from rangeloom.operators.access_log import requests
from rangeloom.operators.windows import number_rows
from rangeloom.workspace import materialize

# Cardinality of each categorical feature. Missing values map to the last category.
_HOURS = 25
_WEEKDAYS = 8
_STATUS_CLASSES = 7
_AGENT_SLOTS = 64


def build_traffic_profiles(
    log: DataFrame, ranges: DataFrame, min_requests: int = 20
) -> DataFrame:
    """Build a ``features`` vector for each network with at least ``min_requests`` requests.

    Features are the square roots of its request shares by hour, weekday, status class and user
    agent family; the square root stabilizes variance across common and rare categories. The
    network's name and addresses do not leak into the features.
    """
    parsed = requests(log).withColumn("_stamp", log_fields.extract_timestamp("line"))
    parsed = evaluate_once(
        parsed,
        time=log_fields.epoch_seconds("_stamp"),
        response=log_fields.extract_response("line"),
    )
    categoricals = [
        (log_fields.hour_of_day("time"), _HOURS),
        (pmod(log_fields.epoch_day("time"), lit(7)), _WEEKDAYS),
        (integer_divide(log_fields.response_status("response"), 100), _STATUS_CLASSES),
        (
            pmod(
                F.hash(log_fields.extract_user_agent_family("line")), lit(_AGENT_SLOTS)
            ),
            _AGENT_SLOTS,
        ),
    ]
    feature_indices, n_features = [], 0
    for category, cardinality in categoricals:
        feature_indices.append(
            (least(category, lit(cardinality - 1)) + n_features).cast("int")
        )
        n_features += cardinality
    profiles = compute_feature_shares(
        parsed, ranges, feature_indices, n_features, min_requests
    )
    features = array_to_vector(transform("shares", lambda share: sqrt(share)))
    return materialize(
        profiles.select("network", "n_requests", features.alias("features"))
    )


def with_labels(
    profiles: DataFrame, known_kinds: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each network's ``known_kind`` label and a ``held_out`` flag for the train/test split.

    A network is labelled if it has exactly one distinct kind in ``known_kinds``. The 25% holdout
    is chosen by a seeded hash of the network name, so it is independent of label and traffic.
    """
    unambiguous = (
        known_kinds.groupBy("network")
        .agg(F.min("kind").alias("known_kind"), F.max("kind").alias("_other"))
        .where("known_kind = _other")
        .join(profiles, "network", "left_semi")
        .select("network", "known_kind", xxhash64(lit(seed), "network").alias("_draw"))
    )
    ranked = number_rows(unambiguous, ["_draw", "network"], size="labelled")
    labels = ranked.selectExpr(
        "network", "known_kind", "pos <= labelled div 4 as held_out"
    )
    return profiles.join(labels, "network", "left").fillna({"held_out": False})


def train(labelled: DataFrame, path: str) -> PipelineModel | None:
    """Fit and save a classifier on the labelled training split, or return ``None`` if it is empty.

    Regularization limits the effect of the few incorrect manual labels. The model is reloaded from
    ``path`` because a freshly fitted one carries its training summary, which cannot always be
    serialized to executors.
    """
    training_set = repartition_for_training(
        labelled.where("known_kind is not null and not held_out")
    )
    if training_set is None:
        return None
    indexer = StringIndexer(
        inputCol="known_kind", outputCol="label", stringOrderType="alphabetAsc"
    )
    encoder = indexer.fit(training_set)
    classifier = LogisticRegression(
        family="multinomial",
        regParam=0.003,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_kind", labels=encoder.labels
    )
    PipelineModel([classifier.fit(encoder.transform(training_set)), decoder]).save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel | None, profiles: DataFrame) -> DataFrame:
    """Add a ``predicted_kind`` column, which is null if ``model`` is ``None``."""
    if model is None:
        return profiles.withColumn("predicted_kind", lit(None).cast("string"))
    return model.transform(profiles).select(*profiles.columns, "predicted_kind")
