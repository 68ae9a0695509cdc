"""Test streaming queries with out-of-order rows, multiple micro-batches and restarts."""

import json
import random
from types import SimpleNamespace
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from contrail import schemas
from contrail.sources.capture import MESSAGES, OBSERVATIONS, SEGMENTS
from contrail.sources.files import stream_files
from contrail.sources.topics import KAFKA_COLUMNS, FolderTopic, KafkaTopic
from contrail.streaming import publish
from tests.support import (
    NOW,
    append_parquet_file,
    make_kafka_message,
    records,
    table,
    to_sorted_tuples,
)


def shuffle_and_split(source_table, capture):
    rows = pq.read_table(source_table.path(capture)).to_pylist()
    random.Random(3).shuffle(rows)
    return rows[::2], rows[1::2]


def run_stream_to_completion(start_query, input_dir, schema, warehouse):
    start_query(
        stream_files(warehouse.spark, str(input_dir), schema, 1),
        warehouse,
        interval=None,
    ).awaitTermination()


def fail_after(write_fn):
    """Wrap a write function to simulate a crash after the write succeeds but before the checkpoint commit."""

    def write_then_fail(*args):
        write_fn(*args)
        raise OSError("stopped on purpose")

    return write_then_fail


def test_publisher_reports_counts_and_resumes_from_checkpoint(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))

    def write_and_publish_snapshot(snapshot_id, states):
        body = json.dumps({"time": 1, "states": states})
        append_parquet_file(
            tmp_path / "feed",
            schemas.SNAPSHOT,
            [{"snapshot_id": snapshot_id, "fetched_at": NOW, "body": body}],
        )
        snapshots_df = stream_files(spark, str(tmp_path / "feed"), schemas.SNAPSHOT)
        return publish.await_publisher(
            publish.start_publisher(snapshots_df, topic, str(tmp_path / "progress"))
        )

    assert write_and_publish_snapshot(1, [["a"], ["a"], None, []]) == {
        "published": 2,
        "skipped": 2,
    }
    assert write_and_publish_snapshot(2, [["a"]]) == {"published": 1, "skipped": 0}
    partition_offsets = to_sorted_tuples(
        topic.read(spark), "kafka_partition", "kafka_offset"
    )
    assert len(partition_offsets) == len(set(partition_offsets)) == 3
    assert len({partition for partition, _ in partition_offsets}) == 1


@pytest.fixture
def connector(spark):
    """Mock the Kafka connector to return one record and capture its options, since tests run without a broker."""
    messages_df = table(spark, schemas.MESSAGE, [make_kafka_message(7, b"value")])
    mock_session = MagicMock()
    mock_options = mock_session.readStream.format.return_value.options
    mock_options.return_value.load.return_value = messages_df.withColumnsRenamed(
        KAFKA_COLUMNS
    )
    return SimpleNamespace(
        session=mock_session, configure=mock_options, delivered=messages_df
    )


def test_kafka_tail_reads_from_latest_offsets_in_bounded_batches(connector):
    tail_df = KafkaTopic("broker.invalid:9092", "states").tail(
        connector.session, "progress"
    )
    assert records(tail_df) == records(connector.delivered)
    connector.session.readStream.format.assert_called_once_with("kafka")
    assert connector.configure.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "states",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5000",
        "maxRecordsPerPartition": "100000",
    }


@pytest.mark.parametrize(
    ("options", "start"), [({}, "earliest"), ({"startingOffsets": "latest"}, "latest")]
)
def test_kafka_stream_reads_from_earliest_offsets_unless_overridden(
    connector, options, start
):
    KafkaTopic("broker.invalid:9092", "states", options).stream(
        connector.session, batch_limit=9
    )
    reader_options = connector.configure.call_args.kwargs
    assert (
        reader_options["startingOffsets"],
        reader_options["maxOffsetsPerTrigger"],
    ) == (start, "9")


def test_kafka_stream_is_unthrottled_and_fails_on_data_loss_by_default(connector):
    KafkaTopic("broker.invalid:9092", "states").stream(connector.session)
    reader_options = connector.configure.call_args.kwargs
    assert (
        "maxOffsetsPerTrigger" not in reader_options
        and reader_options["failOnDataLoss"] == "true"
    )


def test_folder_topic_rejects_batch_limit_below_messages_per_file(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), file_messages=4)
    append_parquet_file(
        tmp_path / "topic",
        schemas.MESSAGE,
        [make_kafka_message(offset, None) for offset in range(4)],
    )
    with pytest.raises(ValueError, match="cannot keep a limit of 3"):
        topic.stream(spark, batch_limit=3)
    with pytest.raises(ValueError, match="cannot keep a limit of 3"):
        topic.tail(spark, str(tmp_path / "progress"), batch_limit=3)
