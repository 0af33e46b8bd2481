"""Ready-to-run jobs over a folder of tables, one function per job.

Each function takes a SparkSession and the folder that holds the Parquet tables
(``sensor_topic``, ``sensor_registry``, ``reading_exports``, ``landing_lines``)
and returns a DataFrame. Jobs that write sinks or run a stream put them in a
fresh folder under the session's ``spark.checkpoint.dir`` and return a read of
their result sink.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import LOG_PREFIX, RECEIVED_PREFIX, prefixed
from sensorflow.operators import convert, custom
from sensorflow.operators.decode import decode_payload as decode
from sensorflow.operators import enrich as enrich_ops
from sensorflow.operators.lookup import plan_lookup
from sensorflow.operators.parse import parse_and_validate, parse_measurements as parse_op
from sensorflow.operators.parse import validate_measurements as validate_op
from sensorflow.operators.rebalance import rebalance, spread_if_narrow
from sensorflow.plans import classify as classify_plan
from sensorflow.plans import summaries
from sensorflow.plans.comparison import compare_exports
from sensorflow.plans.exports import messages, publish, read_published, run_export_roundtrip
from sensorflow.plans.job import JobSettings
from sensorflow.plans.drift import sensor_drift as find_drift
from sensorflow.plans.landing import LANDING_ID, landing_records, run_landing_batch
from sensorflow.plans.lateness import lateness_profile as profile_lateness
from sensorflow.plans.outages import sensor_outages as find_outages
from sensorflow.plans.readings import ReadingStore, export_readings, store_readings, topic_readings
from sensorflow.plans.topic import TOPIC_ID, preview, producer_keys, run_topic_batch, topic_output, topic_records
from sensorflow.plans.unknown_ids import unknown_id_matches as match_unknown_ids
from sensorflow.session import fresh_dir
from sensorflow.sinks.files import batch_path, write_audit
from sensorflow.sources.exports import read_exports
from sensorflow.sources.landing import read_landing_lines
from sensorflow.sources.registry import check_registry, read_registry
from sensorflow.sources.topic import read_topic, read_topic_stream
from sensorflow.streaming.gaps import start_gap_streams
from sensorflow.streaming.latest import LATEST_COLUMNS, start_latest_stream
from sensorflow.streaming.overheating import start_overheating_stream
from sensorflow.streaming.runner import run_to_end
from sensorflow.streaming.topic import start_replay, start_topic_stream


LOG = logging.getLogger("sensorflow")

# File name of the topic dump inside the tables folder.
TOPIC_FILE = "sensor_topic.parquet"


def table(tables_dir: str, name: str) -> str:
    """Path of one table in the folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic, spread over the cluster's cores when its files cannot be split enough."""
    topic = read_topic(spark, table(tables_dir, "sensor_topic"))
    return spread_if_narrow(topic, spark.sparkContext.defaultParallelism)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_registry(spark, table(tables_dir, "sensor_registry"))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = check_registry(_registry(spark, tables_dir))
    plan = plan_lookup(registry, key_counts_from=producer_keys(_topic(spark, tables_dir)))
    return classify_plan.classify(topic_records(_topic(spark, tables_dir)), registry, plan, TOPIC_ID)


def _valid_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = parse_and_validate(topic_records(_topic(spark, tables_dir)))
    return checked.where(F.col("reject_reason").isNull()).select(*TOPIC_ID, "sensor_id", "ts_raw", "value_raw")


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic record's value bytes as UTF-8 text, with partition and offset."""
    return topic_records(_topic(spark, tables_dir))


def audit_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the audit line of every raw record, before any parsing, and read it back."""
    output = topic_output(fresh_dir(spark, "audit_received"))
    write_audit(topic_records(_topic(spark, tables_dir)), batch_path(output.audit, 0), TOPIC_ID, RECEIVED_PREFIX)
    return output.read_audit(spark)


def write_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the topic job, which appends ``LOG: `` lines to its text log; the lines with their record."""
    output = run_topic_batch(spark, _topic(spark, tables_dir), _registry(spark, tables_dir), fresh_dir(spark, "write_log"))
    return output.read_results(spark).select(*TOPIC_ID, prefixed(LOG_PREFIX, F.col("line")).alias("log_line"))


def parse_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three envelope texts of each topic record (NULL where absent or not strings)."""
    return parse_op(topic_records(_topic(spark, tables_dir))).select(*TOPIC_ID, "sensor_id", "ts_raw", "value_raw")


def validate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first structural or numeric reject reason of each topic record, or NULL."""
    return validate_op(topic_records(_topic(spark, tables_dir))).select(*TOPIC_ID, "reject_reason")


def sensor_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry, refused when an id repeats or is NULL, or a flag is NULL."""
    return check_registry(_registry(spark, tables_dir))


def enrich_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid measurements with the registry name and flag; unregistered ids get NULLs."""
    registry = check_registry(_registry(spark, tables_dir))
    return enrich_ops.enrich_sensors(_valid_measurements(spark, tables_dir), registry, salt_by=TOPIC_ID)


def unknown_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid measurements whose id is not exactly a registered id."""
    registry = check_registry(_registry(spark, tables_dir))
    return enrich_ops.unknown_sensors(_valid_measurements(spark, tables_dir), registry, salt_by=TOPIC_ID)


def convert_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported Kelvin texts as 32-bit floats, and Celsius from them."""
    exports = read_exports(spark, table(tables_dir, "reading_exports")).select("reading_id", "value_raw")
    return convert.kelvin_to_celsius(convert.cast_kelvin(exports)).select("reading_id", "value_raw", "kelvin", "celsius")


def replay_from_offsets(spark: SparkSession, tables_dir: str, starting_offsets="earliest") -> DataFrame:
    """Reprocess the topic from the given starting offsets into a fresh sink and checkpoint."""
    path = table(tables_dir, "sensor_topic")
    query, output = start_replay(
        read_topic_stream(spark, tables_dir, file_glob=TOPIC_FILE),
        _registry(spark, tables_dir),
        fresh_dir(spark, "replay_from_offsets"),
        starting_offsets,
        current=read_topic(spark, path),
    )
    run_to_end(query)
    return output.read_results(spark)


def rebalance_topic(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The topic records spread round-robin over ``n`` partitions (default: the cluster's parallelism)."""
    topic = read_topic(spark, table(tables_dir, "sensor_topic"))
    return rebalance(topic, n or spark.sparkContext.defaultParallelism)


def custom_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic job's results with three user stages.

    A Column map adds Fahrenheit, a Column predicate keeps readings that are
    numbers (not NaN), and a pandas map labels each reading cold, comfortable or
    warm. The pandas function is defined here so that it travels to the Python
    workers with the plan.
    """

    def comfort_band(batch: pd.DataFrame) -> pd.DataFrame:
        edges = [-float("inf"), 18.0, 24.0, float("inf")]
        bands = pd.cut(batch["celsius"], edges, labels=["cold", "comfortable", "warm"], right=False)
        out = batch[["partition", "offset", "line", "fahrenheit"]].copy()
        out["band"] = bands.astype("string")
        return out

    results = classify_plan.results(_classified(spark, tables_dir), TOPIC_ID)
    nine_fifths = F.lit(1.8).cast("float")
    with_f = custom.map_stage(results, {"fahrenheit": lambda df: df["celsius"] * nine_fifths + F.lit(32.0).cast("float")})
    numbers = custom.filter_stage(with_f, lambda df: ~F.isnan(df["celsius"]))
    return custom.pandas_stage(
        numbers.select("partition", "offset", "line", "celsius", "fahrenheit"),
        comfort_band,
        "partition int, offset bigint, line string, fahrenheit float, band string",
    )


def temperature_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the topic job with quarantine: audit, records, log; return the result rows."""
    output = run_topic_batch(spark, _topic(spark, tables_dir), _registry(spark, tables_dir), fresh_dir(spark, "temperature_batch"))
    return output.read_results(spark)


def temperature_batch_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the topic job in fail mode; it raises RejectedRecordError at the first rejected record."""
    output = run_topic_batch(
        spark,
        _topic(spark, tables_dir),
        _registry(spark, tables_dir),
        fresh_dir(spark, "temperature_batch_strict"),
        JobSettings(on_error="fail"),
    )
    return output.read_results(spark)


def temperature_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the topic job as a checkpointed stream over all available records; return its result sink."""
    root = fresh_dir(spark, "temperature_stream")
    query, output = start_topic_stream(
        read_topic_stream(spark, tables_dir, file_glob=TOPIC_FILE),
        _registry(spark, tables_dir),
        f"{root}/sink",
        f"{root}/checkpoint",
        available_now=True,
    )
    run_to_end(query)
    return output.read_results(spark)


def stream_with_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic stream with two user stages: drop impossible temperatures, trim the sensor names."""
    root = fresh_dir(spark, "stream_with_stages")
    possible = custom.Keep(lambda df: (df.kelvin >= 0) & ~F.isnan("kelvin"))
    trimmed = custom.Change("sensor_name", lambda df: F.trim("sensor_name"))
    query, output = start_topic_stream(
        read_topic_stream(spark, tables_dir, file_glob=TOPIC_FILE),
        _registry(spark, tables_dir),
        f"{root}/sink",
        f"{root}/checkpoint",
        settings=JobSettings(stages=(possible, trimmed)),
        available_now=True,
    )
    run_to_end(query)
    return output.read_results(spark)


def landing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job over every landing line; return the emitted lines."""
    lines = read_landing_lines(spark, table(tables_dir, "landing_lines"))
    lines = spread_if_narrow(lines, spark.sparkContext.defaultParallelism)
    output = run_landing_batch(spark, lines, _registry(spark, tables_dir), fresh_dir(spark, "landing_batch"))
    return output.read_results(spark)


def publish_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish complete export rows as JSON messages to a topic-shaped folder; read the messages back."""
    root = fresh_dir(spark, "publish_measurements")
    published = publish(read_exports(spark, table(tables_dir, "reading_exports")), f"{root}/topic", f"{root}/refused")
    LOG.info("published to %s; %d export rows refused for NULL fields (see %s)", published["topic_dir"], published["refused"], published["refused_dir"])
    return read_published(spark, published["topic_dir"]).select("reading_id", "key", "value", "topic")


def export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the exports, then run the job over the published messages; the emitted readings."""
    output = run_export_roundtrip(
        spark,
        read_exports(spark, table(tables_dir, "reading_exports")),
        _registry(spark, tables_dir),
        fresh_dir(spark, "export_roundtrip"),
    )
    return output.read_results(spark)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the topic job rejects, with its payload and first reason."""
    return classify_plan.quarantine(_classified(spark, tables_dir), TOPIC_ID)


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per outcome: emit, disabled and each reject reason."""
    return classify_plan.outcome_counts(_classified(spark, tables_dir))


def console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the ten emitted lines with the smallest (partition, offset), untruncated; return them."""
    return preview(classify_plan.results(_classified(spark, tables_dir), TOPIC_ID), 10)


def _readings(spark: SparkSession, tables_dir: str, name: str) -> ReadingStore:
    """All emitted readings of the topic, the landed files and the exports, stored in a new folder."""
    store = store_readings(
        read_topic(spark, table(tables_dir, "sensor_topic")),
        read_landing_lines(spark, table(tables_dir, "landing_lines")),
        read_exports(spark, table(tables_dir, "reading_exports")),
        _registry(spark, tables_dir),
        fresh_dir(spark, name),
    )
    LOG.info("readings stored in %s; those without a readable time are set aside", store.root)
    return store


def latest_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a table of every enabled sensor's latest temperature; return the table."""
    root = fresh_dir(spark, "latest_temperature")
    stream = read_topic_stream(spark, tables_dir, file_glob=TOPIC_FILE)
    query, latest = start_latest_stream(stream, _registry(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", available_now=True)
    run_to_end(query)
    return latest.read(spark).select(*LATEST_COLUMNS)


def reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of all sources with every reading once, and how often each source has it."""
    return _readings(spark, tables_dir, "reading_history").history(spark)


def hourly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's readings per hour over all sources, every reading counted once."""
    return summaries.hourly_temperature(_readings(spark, tables_dir, "hourly_temperature").history(spark))


def temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch per sensor and day; return quantiles of days and months made from the stored days."""
    root = fresh_dir(spark, "temperature_quantiles")
    days = summaries.daily_sketches(_readings(spark, tables_dir, "quantile_readings").history(spark))
    days.write.parquet(root)
    return summaries.temperature_quantiles(spark.read.schema(days.schema).parquet(root))


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than a day of the enabled sensors, and the sensors that never reported."""
    registry = check_registry(_registry(spark, tables_dir))
    now = read_topic(spark, table(tables_dir, "sensor_topic")).agg(F.unix_micros(F.max("timestamp"))).first()[0]
    records = topic_readings(_topic(spark, tables_dir), registry)
    return find_outages(records, registry, now)


def export_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exported reading beside the sensor's last topic reading at that time."""
    registry = check_registry(_registry(spark, tables_dir))
    exports = read_exports(spark, table(tables_dir, "reading_exports"))
    exports = export_readings(spread_if_narrow(exports, spark.sparkContext.defaultParallelism), registry)
    timed = F.col("measured_at").isNotNull()
    return compare_exports(exports.where(timed), topic_readings(_topic(spark, tables_dir), registry).where(timed))


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and when each sensor drifts from its usual temperature, up and down."""
    return find_drift(_readings(spark, tables_dir, "sensor_drift").history(spark))


def unknown_id_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unregistered id of the three sources, with the registered sensor that it stands for."""
    registry = check_registry(_registry(spark, tables_dir))
    plan = plan_lookup(registry, key_counts_from=producer_keys(_topic(spark, tables_dir)))
    lines = landing_records(read_landing_lines(spark, table(tables_dir, "landing_lines")))
    exports = decode(messages(read_exports(spark, table(tables_dir, "reading_exports"))).select("reading_id", "value"))
    sources = [(topic_records(_topic(spark, tables_dir)), TOPIC_ID), (lines, LANDING_ID), (exports, ["reading_id"])]
    return match_unknown_ids([classify_plan.classify(records, registry, plan, ids) for records, ids in sources], registry)


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many topic readings are late by how many minutes, and how many a watermark would lose."""
    readings = topic_readings(_topic(spark, tables_dir), check_registry(_registry(spark, tables_dir)), more=["topic"])
    return profile_lateness(readings.where(F.col("measured_at").isNotNull()))


def topic_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic and the landed lines; return the landed readings that fill gaps in the topic."""
    root = fresh_dir(spark, "topic_gap_fill")
    schema = read_landing_lines(spark, table(tables_dir, "landing_lines")).schema
    lines = spark.readStream.schema(schema).option("pathGlobFilter", "landing_lines.parquet").parquet(tables_dir)
    topic = read_topic_stream(spark, tables_dir, file_glob=TOPIC_FILE)
    queries, tables = start_gap_streams(topic, lines, _registry(spark, tables_dir), f"{root}/tables", f"{root}/checkpoint", available_now=True)
    for query in queries:
        run_to_end(query)
    return tables.read(spark)


def overheating_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a table of the times when sensors stayed too warm; return the table."""
    root = fresh_dir(spark, "overheating_episodes")
    stream = read_topic_stream(spark, tables_dir, file_glob=TOPIC_FILE)
    query, warm = start_overheating_stream(stream, _registry(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", available_now=True)
    run_to_end(query)
    return warm.read(spark)
