"""Run Contrail jobs. Pass Spark cluster settings to spark-submit."""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas
from contrail.functions.times import BATCH_INTERVAL
from contrail.jobs import adhoc, loading, reports, training
from contrail.jobs.history import CapturedHistory, History, StoredHistory
from contrail.ml.clusters import elbow_curve
from contrail.ml.features import MIN_TRAINING_ROWS
from contrail.ml.scoring import score_requests
from contrail.ml.store import ModelStore
from contrail.operators import payloads
from contrail.operators.alerts import ALERT_THRESHOLD
from contrail.operators.layers import with_observation_id
from contrail.operators.sessions import SESSION_GAP
from contrail.session import build_session
from contrail.sources.database import Database
from contrail.sources.files import stream_files
from contrail.sources.tables import SLICE_LENGTH
from contrail.sources.topics import FolderTopic, KafkaTopic, Topic
from contrail.sources.warehouse import Warehouse
from contrail.streaming import ingest, publish, scoring, traffic

TRAINERS = {trainer.name: trainer for trainer in training.TRAINERS}


def topic(text: str) -> Topic:
    """Parse ``kafka://<servers>/<name>[?<connector options>]`` or ``<folder>[?file_messages=<number>]``."""
    address, _, query = text.partition("?")
    options = dict(parse_qsl(query))
    if not address.startswith("kafka://"):
        return FolderTopic(
            address, **{name: int(value) for name, value in options.items()}
        )
    servers, name = address.removeprefix("kafka://").split("/")
    return KafkaTopic(servers, name, options)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a positive integer number of seconds as a duration."""
    if int(text) <= 0:
        raise ValueError(text)
    return timedelta(seconds=int(text))


CONNECTION_OPTIONS = {
    "--prefix": {
        "default": "flights",
        "help": "start of the database's table names (default: flights)",
    },
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "most connections per table (default: 8)",
    },
}

# CLI options by group. Each command selects its groups with the ``job`` decorator.
OPTIONS = {
    "warehouse": {
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--slice": {
            "type": seconds,
            "default": SLICE_LENGTH,
            "help": "seconds in a partition (default: 3600)",
        },
    },
    "topic": {
        "--topic": {
            "required": True,
            "type": topic,
            "help": "kafka://<servers>/<name>, or a folder",
        }
    },
    "pace": {
        "--interval": {
            "type": seconds,
            "default": BATCH_INTERVAL,
            "help": "seconds between batches (default: 15)",
        },
        "--once": {
            "action": "store_true",
            "help": "work off what has arrived, then end",
        },
    },
    "limit": {
        "--batch-limit": {
            "type": int,
            "help": "most messages in a batch (default: no limit; tail: 5000)",
        }
    },
    "history": {
        "--capture": {"help": "read this capture and not the warehouse's layers"},
        "--url": {
            "help": "read the layers of the database at this JDBC address and not the warehouse's"
        },
        **CONNECTION_OPTIONS,
    },
    "now": {
        "--now": {
            "type": moment,
            "help": "the moment to look back from (default: the clock)",
        }
    },
    "models": {"--models": {"required": True, "help": "folder of the model store"}},
    "publisher": {
        "--snapshots": {
            "required": True,
            "help": "folder in which feed snapshots are landed",
        },
        "--progress": {
            "required": True,
            "help": "folder in which the job records its progress",
        },
    },
    "database": {
        "--url": {"required": True, "help": "JDBC address"},
        **CONNECTION_OPTIONS,
    },
    "panels": {
        "--country": {"help": "show only this country on the map"},
        "--hours": {
            "type": int,
            "default": 24,
            "help": "span of the time series (default: 24)",
        },
        "--threshold": {
            "type": float,
            "default": ALERT_THRESHOLD,
            "help": "least score of an alert (default: 0.6)",
        },
        "--every": {
            "type": seconds,
            "help": "refresh at this interval in seconds until stopped (default: once)",
        },
    },
    "choice": {
        "--model": {
            "choices": [*TRAINERS, "all"],
            "default": "all",
            "help": "what to train (default: all)",
        },
        "--min-rows": {
            "type": int,
            "default": MIN_TRAINING_ROWS,
            "help": "fewest rows for a model (default: 100)",
        },
    },
    "gap": {
        "--gap": {
            "type": seconds,
            "default": SESSION_GAP,
            "help": "longest silence in a flight (default: 1800)",
        }
    },
    "requests": {"--requests": {"required": True, "help": "Parquet table of requests"}},
    "query": {
        "text": {"help": "the query, with :name for each parameter"},
        "--parameters": {
            "type": json.loads,
            "help": "the parameters' values as a JSON object",
        },
    },
    "patterns": {
        "--like": {
            "action": "append",
            "default": [],
            "help": "wildcard pattern for the whole text",
        },
        "--regex": {
            "action": "append",
            "default": [],
            "help": "regular expression that may match anywhere",
        },
    },
}


def job(*option_groups: str) -> Callable:
    """Mark a ``Commands`` method as a subcommand that accepts the given option groups."""

    def decorator(method: Callable) -> Callable:
        method.option_groups = option_groups
        return method

    return decorator


class Commands:
    """CLI subcommands, one per method. Any DataFrame that a command returns is printed."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse configured by the CLI options."""
        return Warehouse(self.spark, self.options.warehouse, self.options.slice)

    @job("publisher", "topic", "pace")
    def publish(self) -> None:
        """Publish landed feed snapshots to a topic as messages."""
        snapshots_df = stream_files(
            self.spark, self.options.snapshots, schemas.SNAPSHOT
        )
        query = publish.start_publisher(
            snapshots_df, self.options.topic, self.options.progress, self._interval()
        )
        print(dict(publish.await_publisher(query)))

    @job("topic", "warehouse", "pace", "limit")
    def etl(self) -> None:
        """Stream a topic into the raw, staging, rollup, country and hourly tables."""
        self._follow(ingest.start_etl, self._messages())

    @job("topic", "database", "warehouse", "pace", "limit")
    def database(self) -> None:
        """Stream a topic into the five layer tables in a relational database."""
        self._follow(
            ingest.start_database_load, self._messages(), database=self._database()
        )

    @job("topic", "warehouse", "pace", "limit")
    def tail(self) -> DataFrame:
        """Ingest new observations only, skipping the topic's backlog."""
        limit = self.options.batch_limit
        ingest.start_tail(
            self.options.topic, self.warehouse, limit, self._interval()
        ).awaitTermination()
        return loading.tail_audit(self.warehouse)

    @job("topic", "warehouse", "pace", "limit")
    def land(self) -> None:
        """Write an unmodified copy of each message exactly once."""
        self._follow(ingest.start_landing, self._messages())

    @job("topic", "warehouse", "pace", "limit")
    def hourly(self) -> None:
        """Aggregate traffic by event hour."""
        self._follow(traffic.start_hourly_counts, self._messages())

    @job("topic", "warehouse", "pace", "limit")
    def countries(self) -> None:
        """Aggregate traffic by country in 15-second windows."""
        self._follow(traffic.start_country_slots, self._messages())

    @job("topic", "warehouse", "pace", "limit")
    def aircraft(self) -> None:
        """Maintain one row per aircraft with its latest state."""
        self._follow(traffic.start_aircraft_state, self._observations())

    @job("warehouse", "pace")
    def active(self) -> None:
        """Stream the rollup table and track active aircraft at 30-second intervals."""
        self._follow(traffic.start_active_periods, self.warehouse.rollup.stream())

    @job("topic", "warehouse", "models", "pace", "limit")
    def predict_speeds(self) -> None:
        """Predict the speed of each incoming observation."""
        self._follow(
            scoring.start_speed_predictions, self._observations(), store=self._store()
        )

    @job("warehouse", "models", "pace")
    def flag_anomalies(self) -> None:
        """Stream the rollup table and score each new segment with the anomaly detector."""
        self._follow(
            scoring.start_anomaly_flags,
            self.warehouse.rollup.stream(),
            store=self._store(),
        )

    @job("topic", "warehouse")
    def backfill(self) -> DataFrame:
        """Rebuild the five layer tables from all retained messages."""
        loading.backfill(self.warehouse, self.options.topic.read(self.spark))
        return self.counts()

    @job("warehouse")
    def counts(self) -> DataFrame:
        """Count the rows in each of the five layer tables."""
        return loading.layer_counts(self.warehouse)

    @job("topic", "warehouse")
    def validate(self) -> DataFrame:
        """Validate all retained messages against the constraints and quarantine the invalid ones."""
        validation_df = loading.audit_messages(
            self.warehouse, self.options.topic.read(self.spark)
        )
        return validation_df.groupBy("is_valid", "validation_note").count()

    @job("warehouse", "history", "now", "panels")
    def dashboard(self) -> DataFrame:
        """Refresh the tables for all dashboard panels."""
        panel_args = (self.options.country, self.options.hours, self.options.threshold)
        interval = self.options.every
        while True:
            start_time = time.monotonic()
            panels = reports.refresh_dashboard(
                self._history(), self.warehouse, self._now(), *panel_args
            )
            if not interval:
                return reports.summarize_counts(panels, "panel")
            time.sleep(
                max(0.0, start_time + interval.total_seconds() - time.monotonic())
            )

    @job("warehouse", "history", "now")
    def explore(self) -> DataFrame:
        """Write the exploratory analysis report for the last hour."""
        return reports.summarize_exploration(
            reports.explore(self._history(), self.warehouse, self._now())
        )

    @job("warehouse", "history", "now")
    def features(self) -> DataFrame:
        """Write the feature report for the last two hours."""
        return reports.build_features(self._history(), self.warehouse, self._now())[
            "feature_summary"
        ]

    @job("warehouse", "history", "now")
    def visuals(self) -> DataFrame:
        """Write the tables for the visualization report."""
        return reports.summarize_counts(
            reports.build_visuals(self._history(), self.warehouse, self._now()),
            "view_name",
        )

    @job("warehouse", "history", "gap")
    def sessions(self) -> DataFrame:
        """Sessionize each aircraft's observations into flights and write the result."""
        return reports.build_sessions(self._history(), self.warehouse, self.options.gap)

    @job("warehouse", "history", "now", "models", "choice")
    def train(self) -> DataFrame:
        """Train and register one or all models. Write scores back if all three are trained."""
        trainers = [
            trainer
            for name, trainer in TRAINERS.items()
            if self.options.model in (name, "all")
        ]
        storage_args = (self._history(), self.warehouse, self._store())
        return training.train_and_publish(
            *storage_args, self._now(), trainers, self.options.min_rows
        )

    @job("warehouse", "history", "models")
    def study(self) -> DataFrame:
        """Write the modelling study report and save its models in the store's 'study' subfolder."""
        store = ModelStore(self.spark, f"{self.options.models}/study")
        return training.run_study(self._history().segments(), self.warehouse, store)[
            "metrics"
        ]

    @job("warehouse", "history")
    def elbow(self) -> DataFrame:
        """Write the elbow curve: the segment clustering cost for k from 2 to 9."""
        curve_df = elbow_curve(self._history().segments())
        return self.warehouse.report_table("modelling", "elbow_curve").replace(curve_df)

    @job("models")
    def models(self) -> DataFrame:
        """Show which models are saved and can be loaded."""
        return self._store().status(list(TRAINERS))

    @job("requests", "warehouse", "models")
    def predict(self) -> DataFrame:
        """Score a table of speed prediction requests and write the results."""
        requests_df = self.spark.read.schema(schemas.PREDICT_REQUEST).parquet(
            self.options.requests
        )
        predictions_df = score_requests(requests_df, self._store())
        return (
            self.warehouse.report_table("requests", "answers")
            .replace(predictions_df)
            .groupBy("status")
            .count()
        )

    @job("warehouse", "history", "query")
    def sql(self) -> DataFrame:
        """Run a SQL query that references the tables by name."""
        return adhoc.run_query(
            self.spark,
            self._history().tables(),
            self.options.text,
            self.options.parameters,
        )

    @job("warehouse", "patterns")
    def search(self) -> DataFrame:
        """Search the raw table's payloads by wildcard pattern or regular expression."""
        wildcards, regexes = (
            {p: p for p in patterns}
            for patterns in (self.options.like, self.options.regex)
        )
        return payloads.search(
            self.warehouse.raw.read().select(schemas.RAW.names), wildcards, regexes
        )

    def _follow(self, start_query: Callable, stream_df: DataFrame, **kwargs) -> None:
        start_query(
            stream_df, warehouse=self.warehouse, interval=self._interval(), **kwargs
        ).awaitTermination()

    def _interval(self) -> timedelta | None:
        return None if self.options.once else self.options.interval

    def _messages(self) -> DataFrame:
        return self.options.topic.stream(self.spark, self.options.batch_limit)

    def _observations(self) -> DataFrame:
        return with_observation_id(loading.to_staging(self._messages()))

    def _database(self) -> Database | None:
        if not self.options.url:
            return None
        properties = (
            json.loads(self.options.properties.read_text())
            if self.options.properties
            else {}
        )
        return Database(
            self.spark,
            self.options.url,
            self.options.prefix,
            properties,
            self.options.connections,
        )

    def _history(self) -> History:
        capture = self.options.capture
        return (
            CapturedHistory(self.spark, capture)
            if capture
            else StoredHistory(self.warehouse, self._database())
        )

    def _store(self) -> ModelStore:
        return ModelStore(self.spark, self.options.models)

    def _now(self) -> datetime:
        return self.options.now or datetime.now(UTC)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per ``@job`` method of ``Commands``."""
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__)
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="most rows of a result to print (default: 100)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, method in vars(Commands).items():
        if hasattr(method, "option_groups"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(run=method)
            for group in method.option_groups:
                for flag, settings in OPTIONS[group].items():
                    subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by ``argv``, reusing the active Spark session if there is one."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("contrail").setLevel(logging.INFO)
    result_df = options.run(
        Commands(SparkSession.getActiveSession() or build_session(), options)
    )
    if result_df is not None:
        result_df.show(options.rows, truncate=False)
