"""Command line for the jobs, for ``spark-submit`` or ``python -m sensorflow``.

Examples::

    spark-submit -m sensorflow topic-batch --topic /data/topic --registry /data/registry --out /shared/run1
    spark-submit -m sensorflow topic-stream --kafka broker:9092 --registry /data/registry \\
        --out /shared/live --checkpoint /shared/live-checkpoint
    spark-submit -m sensorflow replay --topic-folder /data/topic --registry /data/registry \\
        --out /shared/replay-7 --from '{"0": 1200, "3": 88}'
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from sensorflow.plans.exports import publish, publish_to_kafka
from sensorflow.plans.job import JobSettings
from sensorflow.plans.landing import run_landing_batch
from sensorflow.plans.topic import run_topic_batch
from sensorflow.sources.exports import read_exports
from sensorflow.sources.landing import read_landing_lines
from sensorflow.sources.registry import read_registry
from sensorflow.sources.topic import DEFAULT_TOPIC, read_kafka, read_topic, read_topic_stream
from sensorflow.streaming.landing import start_landing_stream
from sensorflow.streaming.runner import DEFAULT_INTERVAL, run_to_end
from sensorflow.streaming.topic import start_replay, start_topic_stream


def _settings(args: argparse.Namespace) -> JobSettings:
    return JobSettings(on_error="fail" if args.strict else "quarantine", preview_rows=10 if getattr(args, "preview", False) else 0)


def _starting_offsets(text: str):
    if text in ("earliest", "latest"):
        return text
    return {int(p): int(o) for p, o in json.loads(text).items()}


def _topic_stream(spark: SparkSession, args: argparse.Namespace):
    if args.kafka:
        return read_kafka(
            spark, args.kafka, args.kafka_topic, max_offsets_per_trigger=args.max_offsets, min_partitions=args.min_partitions
        )
    return read_topic_stream(spark, args.topic_folder, max_files_per_trigger=args.max_files)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorflow", description="Temperature messages to Celsius log lines.")
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("topic-batch", help="run the job once over a topic folder")
    batch.add_argument("--topic", required=True, help="Parquet folder or file with the Kafka record columns")
    batch.add_argument("--registry", required=True)
    batch.add_argument("--out", required=True, help="new folder for audit, records and log")
    batch.add_argument("--strict", action="store_true", help="fail at the first rejected record")

    stream = sub.add_parser("topic-stream", help="run the job as a checkpointed stream")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--topic-folder", help="folder with the Kafka record columns")
    stream.add_argument("--kafka-topic", default=DEFAULT_TOPIC)
    stream.add_argument("--registry", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--interval", default=DEFAULT_INTERVAL)
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    stream.add_argument("--max-files", type=int)
    stream.add_argument("--max-offsets", type=int)
    stream.add_argument("--min-partitions", type=int)
    stream.add_argument("--strict", action="store_true")
    stream.add_argument("--preview", action="store_true", help="print the first ten lines of each batch")

    replay = sub.add_parser("replay", help="reprocess a topic folder from given offsets into a new folder")
    replay.add_argument("--topic-folder", required=True)
    replay.add_argument("--registry", required=True)
    replay.add_argument("--out", required=True, help="new folder for the sink and its checkpoint")
    replay.add_argument("--from", dest="start", default="earliest", help="earliest, latest or JSON {partition: offset}")
    replay.add_argument("--strict", action="store_true")

    landing = sub.add_parser("landing-batch", help="run the job over landing lines")
    landing.add_argument("--lines", required=True, help="Parquet table of landing lines")
    landing.add_argument("--registry", required=True)
    landing.add_argument("--out", required=True)
    landing.add_argument("--strict", action="store_true")

    landing_stream = sub.add_parser("landing-stream", help="stream over files landing in a folder")
    landing_stream.add_argument("--folder", required=True)
    landing_stream.add_argument("--registry", required=True)
    landing_stream.add_argument("--out", required=True)
    landing_stream.add_argument("--checkpoint", required=True)
    landing_stream.add_argument("--interval", default=DEFAULT_INTERVAL)
    landing_stream.add_argument("--once", action="store_true")
    landing_stream.add_argument("--max-files", type=int)
    landing_stream.add_argument("--strict", action="store_true")

    pub = sub.add_parser("publish", help="publish exported readings as topic messages")
    pub.add_argument("--exports", required=True)
    target = pub.add_mutually_exclusive_group(required=True)
    target.add_argument("--kafka", help="bootstrap servers")
    target.add_argument("--topic-folder", help="new folder with the Kafka record columns")
    pub.add_argument("--kafka-topic", default=DEFAULT_TOPIC)
    pub.add_argument("--refused", help="folder for rows refused for NULL fields (with --topic-folder)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorflow {args.command}").getOrCreate()
    if args.command == "topic-batch":
        output = run_topic_batch(spark, read_topic(spark, args.topic), read_registry(spark, args.registry), args.out, _settings(args))
        print(f"results: {output.records} (outcome emit), log: {output.log}, audit: {output.audit}")
    elif args.command == "topic-stream":
        query, _ = start_topic_stream(
            _topic_stream(spark, args),
            read_registry(spark, args.registry),
            args.out,
            args.checkpoint,
            settings=_settings(args),
            available_now=args.once,
            interval=args.interval,
        )
        run_to_end(query)
    elif args.command == "replay":
        query, _ = start_replay(
            read_topic_stream(spark, args.topic_folder),
            read_registry(spark, args.registry),
            args.out,
            _starting_offsets(args.start),
            current=read_topic(spark, args.topic_folder),
            settings=_settings(args),
        )
        run_to_end(query)
    elif args.command == "landing-batch":
        run_landing_batch(spark, read_landing_lines(spark, args.lines), read_registry(spark, args.registry), args.out, _settings(args))
    elif args.command == "landing-stream":
        query, _ = start_landing_stream(
            spark,
            args.folder,
            read_registry(spark, args.registry),
            args.out,
            args.checkpoint,
            settings=_settings(args),
            available_now=args.once,
            interval=args.interval,
            max_files_per_trigger=args.max_files,
        )
        run_to_end(query)
    elif args.command == "publish":
        exports = read_exports(spark, args.exports)
        if args.kafka:
            publish_to_kafka(exports, args.kafka, args.kafka_topic)
        else:
            refused = args.refused or f"{args.topic_folder.rstrip('/')}-refused"
            report = publish(exports, args.topic_folder, refused, args.kafka_topic)
            print(f"{report['refused']} rows refused for NULL fields, listed in {report['refused_dir']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
