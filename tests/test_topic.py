"""Tests for Kafka connector options and record conversion. Broker names are placeholders."""

import pytest

from sensorlake import schemas
from sensorlake.sources.topic import (
    CapturedTopic,
    KafkaTopic,
    from_kafka_columns,
    open_topic,
)
from tests.building import frame, minute
from tests.comparing import assert_same_rows


def test_subscription_defaults_to_latest_offsets():
    assert open_topic("kafka://one:9092,two:9092/readings").read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
    }


def test_address_query_params_set_rate_limit_and_min_partitions():
    topic = open_topic(
        "kafka://one:9092/readings?maxOffsetsPerTrigger=5000&minPartitions=64"
    )
    assert isinstance(topic, KafkaTopic)
    expected = {
        "maxOffsetsPerTrigger": "5000",
        "minPartitions": "64",
        "subscribe": "readings",
    }
    assert expected.items() <= topic.read_options("earliest").items()


@pytest.mark.parametrize("address", ["kafka://one:9092", "kafka:///readings"])
def test_incomplete_kafka_address_is_rejected(address):
    with pytest.raises(ValueError):
        open_topic(address)


def test_non_kafka_address_opens_captured_topic(spark):
    assert open_topic("/captures/topic") == CapturedTopic("/captures/topic")
    with pytest.raises(ValueError, match="starting"):
        CapturedTopic("/captures/topic").subscribe(spark, "/checkpoint", "newest")


def test_kafka_rows_are_converted_to_topic_records(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = from_kafka_columns(
        frame(spark, [(None, b"{}", 3, 2**40, minute(0))], schema)
    )
    assert records_df.schema == schemas.TOPIC_RECORD
    assert_same_rows(records_df, [(3, 2**40, b"{}", minute(0))])
