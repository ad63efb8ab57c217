"""The flight message log: one flight line per message, shaped like a Kafka topic read.

Batch jobs read the stored log; streaming jobs read it as a stream, from Kafka
(`kafka_stream`) or from stored message files (`message_file_stream`).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parse import decoded_fields, split_line, usable_field
from contrail.schema import MESSAGE_SCHEMA

DEFAULT_TOPIC = "flights"


def message_text(value="value") -> Column:
    """The message payload as UTF-8 text; the key is not used."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                 min_partitions: int | None = None, **options: str) -> DataFrame:
    """Read a Kafka topic as a stream of (key, value, topic, partition, offset, timestamp, ...).

    Needs the Spark Kafka connector on the classpath.  One source reads the whole
    topic; parallelism comes from the topic's partitions and `min_partitions`.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def message_file_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored message-log Parquet files.

    `path` is a folder of Parquet files, or one Parquet file, each with the Kafka
    read layout.  New files in the folder are picked up as they appear.
    """
    # As a pattern, a table's path may be a single file or a folder of part files.
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if path.endswith(".parquet"):
        folder, name = posixpath.split(path.rstrip("/"))
        path = f"{folder}/[{name[0]}]{name[1:]}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def message_lines(messages: DataFrame) -> DataFrame:
    """Messages with their payload as text in `line` and the split fields in `fields`."""
    return (messages.withColumn("line", message_text())
            .withColumn("fields", split_line("line")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its ten typed flight fields; unusable fields are NULL."""
    lines = message_lines(messages)
    return lines.select(
        "partition", "offset", F.col("timestamp").alias("publish_time"),
        *decoded_fields(F.col("fields")))


def endpoint_mentions(lines: DataFrame, fields_col: str = "fields") -> DataFrame:
    """One row per usable origin (field 4) or destination (field 5) of each line.

    `role` is `dep` for origins and `arr` for destinations.
    """
    f = F.col(fields_col)
    pairs = F.array(
        F.struct(F.lit("dep").alias("role"), usable_field(f, 4).alias("airport")),
        F.struct(F.lit("arr").alias("role"), usable_field(f, 5).alias("airport")),
    )
    return (lines.select(F.inline(pairs))
            .where(F.col("airport").isNotNull()))
