"""Message topics backed by Kafka or by a directory of Parquet files with the same schema.

Both support batch reads, streaming from the earliest message, tailing new messages, and streaming writes.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from contrail.schemas import MESSAGE
from contrail.sources.files import Folder, stream_files

# Default maximum number of messages per micro-batch when tailing.
BATCH_LIMIT = 5_000

# Fail if messages expire before they are read, and split the topic's few partitions into tasks of a few seconds each.
READER_OPTIONS = {"failOnDataLoss": "true", "maxRecordsPerPartition": "100000"}

# Producer settings: acks from all replicas, idempotent retries and compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
    "kafka.batch.size": "32768",
    "kafka.linger.ms": "50",
}

# Maps each message column to its Kafka connector column.
KAFKA_COLUMNS = {
    "kafka_topic": "topic",
    "kafka_partition": "partition",
    "kafka_offset": "offset",
    "received_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}

# Empty marker file in a job's checkpoint directory, written once a FolderTopic's backlog has been skipped.
BACKLOG_SKIPPED_MARKER = "_BACKLOG_SKIPPED"


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka connector's columns to match the message schema."""
    return kafka_df.select(
        [
            F.col(kafka_col).alias(message_col)
            for message_col, kafka_col in KAFKA_COLUMNS.items()
        ]
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the broker still retains."""
        options = self._options(subscribe=self.name, **READER_OPTIONS)
        return from_kafka_columns(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offsets. Each batch reads all available messages, up to ``batch_limit`` if set."""
        return self._follow(spark, batch_limit, startingOffsets="earliest")

    def tail(
        self, spark: SparkSession, checkpoint_path: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream from the latest offsets, which the connector itself records in ``checkpoint_path``.

        Messages that expire before they are read are skipped.
        """
        return self._follow(
            spark,
            batch_limit or BATCH_LIMIT,
            startingOffsets="latest",
            failOnDataLoss="false",
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return an at-least-once writer for message keys and values. Kafka assigns partitions and offsets."""
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        return records_df.writeStream.format("kafka").options(
            **self._options(topic=self.name, **PRODUCER_OPTIONS)
        )

    def _follow(
        self, spark: SparkSession, batch_limit: int | None, **overrides: str
    ) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        options = self._options(
            subscribe=self.name, **READER_OPTIONS | overrides | rate_limit
        )
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for archiving a Kafka topic or for deployments without a broker.

    Each file holds at most ``file_messages`` messages. Batches read whole files, so a lower batch limit is rejected.
    """

    path: str
    name: str = "aircraft_states"
    partitions: int = 3
    file_messages: int = 1_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory."""
        return spark.read.schema(MESSAGE).parquet(self.path)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest file. Without a ``batch_limit``, batches are sized to the cluster."""
        return stream_files(
            spark, self.path, MESSAGE, batch_limit and self._files_within(batch_limit)
        )

    def tail(
        self, spark: SparkSession, checkpoint_path: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the files added after the job first started with this ``checkpoint_path``.

        Files that expire before they are read are skipped. Without a ``batch_limit``, each batch reads as many files
        as fit within ``BATCH_LIMIT`` messages, with a minimum of one.
        """
        max_files = self._files_within(
            batch_limit or max(BATCH_LIMIT, self.file_messages)
        )
        checkpoint_dir = Folder(spark, checkpoint_path)
        if not checkpoint_dir.holds(BACKLOG_SKIPPED_MARKER):
            # Run no-op batches to checkpoint the existing files as processed without reading them.
            backlog = self.stream(spark).writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            )
            backlog.option("checkpointLocation", checkpoint_path).trigger(
                availableNow=True
            ).start().awaitTermination()
            checkpoint_dir.touch(BACKLOG_SKIPPED_MARKER)
        return stream_files(spark, self.path, MESSAGE, max_files, skip_missing=True)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer. The key's hash determines the partition, and ``sequence`` is the offset."""
        records_df = messages_df.withColumns(
            {
                "kafka_topic": F.lit(self.name),
                "kafka_partition": F.pmod(F.hash("msg_key"), self.partitions),
                "kafka_offset": F.col("sequence"),
                "received_at": F.col("sent_at"),
            }
        )
        sink = records_df.select(MESSAGE.names).writeStream.format("parquet")
        return sink.options(path=self.path, maxRecordsPerFile=self.file_messages)

    def _files_within(self, batch_limit: int) -> int:
        if batch_limit < self.file_messages:
            raise ValueError(
                f"Files of up to {self.file_messages} messages cannot keep a limit of {batch_limit}."
            )
        return batch_limit // self.file_messages


Topic = KafkaTopic | FolderTopic
