"""Stored rows as text records of broker topics, for storage and other consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.operators.parse import encode_line
from sensorlake.streaming.ingest import LOG_SCHEMA, StreamLayout


def topic_records(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """A stream of the stored log's rows as keyless lines of the topics raw, aggregated and late."""
    return spark.readStream.schema(LOG_SCHEMA).parquet(layout.log).select(
        F.col("store").alias("out_topic"),
        F.lit(None).cast("string").alias("out_key"),
        encode_line(F.col("sensor"), F.col("ts"), F.col("value")).alias("out_line"),
        F.col("sensor").alias("name"),
        "ts",
        "value",
    )


def broker_writer(records: DataFrame, servers: str, checkpoint: str, **options: str) -> DataStreamWriter:
    """A writer of topic records to a message broker; ``start`` it to publish.

    Uses Spark's Kafka sink, which delivers at least once: a batch repeated after
    a failure is written again.
    """
    messages = records.select(F.col("out_topic").alias("topic"), F.col("out_key").alias("key"), F.col("out_line").alias("value"))
    writer = messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return writer.option("checkpointLocation", checkpoint).options(**options)
