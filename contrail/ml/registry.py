"""The model registry: stores every training run, with exactly one active run per model name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.times import minute_label
from contrail.schemas import MODEL_RUN
from contrail.sources.database import DatabaseRegistry
from contrail.sources.tables import Table

Registry = Table | DatabaseRegistry


def register(registry: Registry, runs: DataFrame, promote: bool = False) -> DataFrame:
    """Upsert ``runs`` by ``run_id`` and return the updated registry. Registration is idempotent.

    The active run for each model name is the latest by ``trained_at``, then ``run_id``. With ``promote``, the given
    runs take precedence over stored ones, so a new model is activated even if clock skew future-dated an earlier run.
    Runs that do not fit the database schema are reported and skipped.
    """
    if isinstance(registry, DatabaseRegistry):
        runs = registry.admitted(runs)
    existing_runs = registry.read().join(runs.select("run_id"), "run_id", "left_anti")
    history = existing_runs.select(*MODEL_RUN.names, F.lit(False).alias("promoted"))
    history = history.unionByName(
        runs.select(*MODEL_RUN.names, F.lit(promote).alias("promoted"))
    )
    newest_first = Window.partitionBy("model_name").orderBy(
        F.desc("promoted"), F.desc("trained_at"), F.desc("run_id")
    )
    metadata_cols = {
        "version": minute_label(F.col("trained_at")),
        "is_active": F.row_number().over(newest_first) == 1,
    }
    return registry.replace(history.withColumns(metadata_cols))
