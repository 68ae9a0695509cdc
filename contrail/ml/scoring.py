"""Score stored segments and prediction requests with saved models, and write scores back to the segment history."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from contrail.functions.parsing import evaluate_once, is_finite, parse_json_object
from contrail.ml.anomalies import AnomalyTrainer
from contrail.ml.clusters import ClusterTrainer
from contrail.ml.features import ROW_KEY
from contrail.ml.speed import SpeedTrainer
from contrail.ml.store import MEDIANS, ModelStore
from contrail.operators.filters import all_not_null
from contrail.operators.joins import join_lookup
from contrail.schemas import DOUBLE, SCORES, struct
from contrail.session import checkpoint_aggregate, repartition_for_parallelism

# Feature names, in order, for the four values in each row of a request's ``features``.
REQUEST_FEATURES = ("baro_altitude", "vertical_rate", "on_ground_ratio", "true_track")

REQUEST_SCHEMA = struct(features=ArrayType(ArrayType(DOUBLE)))

# Which scores a segment gets: those of its aircraft's oldest or latest scored segment, or its own.
ScoreSelection = Literal["oldest", "latest", "own"]


def score_segments(
    df: DataFrame, store: ModelStore, forest_scores: DataFrame | None = None
) -> DataFrame:
    """Score every row with all three saved models, imputing missing features with the saved medians.

    Anomaly scores are normalised to [0, 1] over ``df``. If the saved forest was fitted on the same data, pass the
    rows scored during fitting as ``forest_scores``. The forest then only scores the rows with missing features.
    """
    model_names = (SpeedTrainer.name, ClusterTrainer.name, AnomalyTrainer.name, MEDIANS)
    speed_model, cluster_model, anomaly_model, medians = store.load_all(model_names)
    if forest_scores is None:
        imputed = anomaly_model.with_raw_score(medians.fill(df))
    else:
        remaining = anomaly_model.with_raw_score(
            medians.fill(df.filter(~all_not_null(anomaly_model.scaling.features)))
        )
        imputed = medians.fill(forest_scores).select(remaining.columns).union(remaining)
    predictions = cluster_model.transform(speed_model.transform(imputed)).withColumn(
        "was_imputed", F.col("filled_count") > 0
    )
    output_columns = [
        ROW_KEY,
        "icao24",
        "last_updated",
        "was_imputed",
        "predicted_velocity",
        "cluster_id",
    ]
    _, scored = anomaly_model.calibrate(
        predictions.select(*output_columns, "raw_score")
    )
    return scored.select(*output_columns, "anomaly_score")


def write_back(
    segments: DataFrame, scores: DataFrame, selection: ScoreSelection = "oldest"
) -> DataFrame:
    """Replace the segments' stored scores and add ``was_updated``, leaving all other columns unchanged.

    With 'oldest' or 'latest', an aircraft's oldest or latest scores are applied to all of its segments. With 'own',
    only the scored segments are updated, each with its own scores. The operation is idempotent.
    """
    if selection == "own":
        join_key, updates = ROW_KEY, scores
    else:
        agg_func = {"oldest": F.min_by, "latest": F.max_by}[selection]
        selected = agg_func(
            F.struct(*SCORES.names), F.struct("last_updated", ROW_KEY)
        ).alias("winner")
        join_key = "icao24"
        updates = checkpoint_aggregate(
            scores.groupBy("icao24").agg(selected).select("icao24", "winner.*")
        )

    new_scores = [F.col(name).alias(f"new_{name}") for name in SCORES.names]
    joined = join_lookup(
        segments,
        updates.select(join_key, F.lit(True).alias("is_scored"), *new_scores),
        join_key,
    )
    was_updated = F.col("is_scored").isNotNull()
    merged_scores = {
        name: F.when(was_updated, F.col(f"new_{name}")).otherwise(F.col(name))
        for name in SCORES.names
    }
    return joined.withColumns(merged_scores).select(
        *segments.drop("was_updated").columns, was_updated.alias("was_updated")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per feature vector, and emit one rejected row per invalid request.

    A request is valid if its ``features`` are one or more rows of exactly four finite JSON numbers.
    """

    def is_valid_vector(vector: Column) -> Column:
        return (F.size(vector) == len(REQUEST_FEATURES)) & F.forall(vector, is_finite)

    feature_rows = evaluate_once(
        parse_json_object(F.col("body"), REQUEST_SCHEMA)["features"]
    )
    valid_rows = F.when(
        (F.size("rows") > 0) & F.forall("rows", is_valid_vector), F.col("rows")
    )
    return (
        requests.select("request_id", feature_rows.alias("rows"))
        .select("request_id", F.posexplode_outer(valid_rows).alias("position", "row"))
        .select(
            "request_id",
            F.coalesce("position", F.lit(-1)).alias("row_index"),
            F.when(F.col("position").isNull(), "rejected")
            .otherwise("ok")
            .alias("status"),
            *[
                F.get("row", index).alias(name)
                for index, name in enumerate(REQUEST_FEATURES)
            ],
        )
    )


def score_requests(requests: DataFrame, store: ModelStore) -> DataFrame:
    """Score batch or streaming requests with the saved speed model. Raises if the model is unavailable."""
    return store.load(SpeedTrainer.name).transform(
        parse_requests(repartition_for_parallelism(requests))
    )
