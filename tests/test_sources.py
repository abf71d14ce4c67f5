"""Sources that need a broker or a socket: options and plans, built without connecting."""

import pytest

from logtide.sources.messages import agent_events_from_records, kafka_options, read_group_stream
from logtide.schemas import MESSAGE_RECORD


def test_kafka_options_by_offset_and_group():
    direct = kafka_options("b:9092", subscribe="course-access", max_offsets_per_trigger=1000)
    assert direct == {
        "kafka.bootstrap.servers": "b:9092",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "subscribe": "course-access",
        "maxOffsetsPerTrigger": "1000",
    }
    group = kafka_options("b:9092", subscribe_pattern="course-.*", group_id="clicks", min_partitions=16)
    assert group["subscribePattern"] == "course-.*" and group["kafka.group.id"] == "clicks" and group["minPartitions"] == "16"
    assigned = kafka_options("b:9092", assign='{"course-access":[0,1]}')
    assert assigned["assign"] == '{"course-access":[0,1]}'


def test_group_name_and_partitions_reach_the_reader(spark):
    opened = []
    read_group_stream(spark, "b:9092", "course-access,app-events", "clicks", 16, read=lambda _, options: opened.append(options))
    assert opened[0]["kafka.group.id"] == "clicks" and opened[0]["minPartitions"] == "16" and opened[0]["subscribe"] == "course-access,app-events"


def test_kafka_options_need_exactly_one_subscription():
    with pytest.raises(ValueError):
        kafka_options("b:9092")
    with pytest.raises(ValueError):
        kafka_options("b:9092", subscribe="a", assign="{}")


def test_records_as_agent_events(spark):
    records = spark.createDataFrame([], MESSAGE_RECORD)
    events = agent_events_from_records(records)
    assert events.columns == ["topic", "partition", "offset", "headers", "body"]
