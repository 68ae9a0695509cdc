"""Publish landed feed snapshots as one keyed JSON message per state vector."""

import logging
from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import messages
from contrail.operators.snapshots import parse_polls, state_vectors
from contrail.sources.topics import Topic
from contrail.streaming import runner

log = logging.getLogger(__name__)

# Name of the per-batch counts in the query's observed metrics.
COUNTS_METRIC = "state_vectors"

REPORT_INTERVAL_SECONDS = 5


def start_publisher(
    snapshots_df: DataFrame,
    topic: Topic,
    checkpoint_path: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start publishing state vectors from a stream of snapshots, skipping invalid snapshots and vectors."""
    counts = [
        F.count("icao24").alias("published"),
        F.count_if(F.col("icao24").isNull()).alias("skipped"),
    ]
    # observe() also splits decoding and encoding into separate codegen stages; fused, they are too large to JIT.
    vectors_df = state_vectors(parse_polls(snapshots_df)).observe(
        COUNTS_METRIC, *counts
    )
    return runner.start(
        topic.writer(messages.encode(messages.drop_null_icao24(vectors_df))),
        checkpoint_path,
        interval,
    )


def await_publisher(query: StreamingQuery) -> Counter:
    """Log each batch until the query terminates, then return the total ``published`` and ``skipped`` vector counts."""
    totals = Counter(published=0, skipped=0)
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and (
                counts := progress.observedMetrics.get(COUNTS_METRIC)
            ):
                last_batch_id = progress.batchId
                totals.update(counts.asDict())
                log.info(
                    "Batch %d: %d vectors published, %d skipped",
                    last_batch_id,
                    counts.published,
                    counts.skipped,
                )
    return totals
