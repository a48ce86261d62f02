"""Streaming sources: a raw table of a folder read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a raw table as a stream: ``<folder>/<name>*.parquet``, each one a file or a folder of part files.

    New files dropped there become new micro-batches in arrival order.  The
    schema is taken from the files present when the job starts.
    """
    files = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as the raw topic envelope: ``seq`` (partition and offset), ``topic_partition``, ``arrival``, ``value``.

    Offsets order records only within a partition, so producers should key
    records by entity id.  Needs the Spark Kafka connector on the classpath.
    """
    from pyspark.sql import functions as F

    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select((F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias("seq"), F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("arrival"), F.col("value").cast("string").alias("value"))
