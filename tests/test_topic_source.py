"""The options that a Kafka subscription is given; no broker is needed for them."""

import json
from types import SimpleNamespace

from sensorflow.sources.topic import kafka_offsets_option, read_kafka


class Reader:
    """Stands in for Spark's reader and returns the options it was given."""

    def __init__(self):
        self.options = {}

    def format(self, name):
        return self.option("format", name)

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.options


def test_partitions_without_an_offset_start_at_the_earliest():
    assert json.loads(kafka_offsets_option("t", {2: 7}, 4)) == {"t": {"0": -2, "1": -2, "2": 7, "3": -2}}
    assert json.loads(kafka_offsets_option("t", {2: 7})) == {"t": {"2": 7}}
    assert kafka_offsets_option("t", "latest", 4) == "latest"


def test_options_of_a_stream_and_of_a_batch():
    settings = {"max_offsets_per_trigger": 500, "min_partitions": 8}
    found = read_kafka(SimpleNamespace(readStream=Reader()), "host:1", "t", starting_offsets={0: 3}, partitions=2, **settings)
    assert found == {
        "format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "t",
        "startingOffsets": '{"t": {"0": 3, "1": -2}}', "maxOffsetsPerTrigger": 500, "minPartitions": 8,
    }
    assert "maxOffsetsPerTrigger" not in read_kafka(SimpleNamespace(read=Reader()), "host:1", stream=False, **settings)
