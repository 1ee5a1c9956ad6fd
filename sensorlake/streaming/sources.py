"""Streams of broker records, from a message broker or from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources import WIRE_MESSAGES_SCHEMA

SENSOR_TOPICS = ["temperature", "energy", "water", "motion", "new_topic"]


def broker_stream(
    spark: SparkSession, servers: str, topics: list[str] = SENSOR_TOPICS, **options: str
) -> DataFrame:
    """Records of the sensor topics from the earliest offset, in the wire layout.

    Uses Spark's Kafka source; the record timestamp is the arrival time.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrival"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
    )


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Records from Parquet files in the wire layout, with the fixed schema.

    Files are taken in order of modification time, ``files_per_batch`` at a
    time if given, so files written in arrival order replay in arrival order.
    """
    reader = spark.readStream.schema(WIRE_MESSAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
