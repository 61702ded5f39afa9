"""The withdrawal change feed: raw messages to typed row images.

Each message is a JSON change record with a ``type`` (INSERT, UPDATE,
DELETE, ...) and a ``data`` list of row images. Messages are parsed once
into VARIANT; ids and times may arrive as numbers or strings and are typed
here, so nothing downstream deals with JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import json as J

MESSAGE_KEY = ["topic_partition", "msg_offset"]
IMAGE_KEY = ["topic_partition", "msg_offset", "pos"]

INTEGER_FIELDS = ["id", "code", "user_code", "create_at"]
TEXT_FIELDS = ["withdraw_amount", "address", "withdraw_currency", "exchange_rate", "chain"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset).

    The broker never assigns an offset twice, so a repeated (partition,
    offset) is a redelivery of the same message, an identical row. A
    producer retry gets a new offset and stays a separate message. Because
    redeliveries are identical, a whole-row ``distinct`` removes them with a
    hash aggregate.
    """
    return messages.distinct()


def cdc_typed_rows(messages: DataFrame, with_state: bool = False) -> DataFrame:
    """Typed row images, one per JSON object in each message's ``data`` list.

    A value that is not a JSON object, or whose ``data`` is not a list,
    yields nothing. ``op`` is the message type, unfiltered. Fields are read
    by their exact names: the four ids and times become BIGINT when they
    hold an integer or a string of decimal digits, the text fields keep the
    JSON string or the text of a number as written. ``with_state`` adds the row's ``status`` and
    ``es``, the time of the change in the source database.
    """
    texts = TEXT_FIELDS + ["status"] if with_state else TEXT_FIELDS
    es = [J.integer(J.member(F.col("_msg"), "es")).alias("es")] if with_state else []
    msg = J.parse(J.numbers_as_text("value"))
    exploded = (messages
                .select(*MESSAGE_KEY, "broker_ts", msg.alias("_msg"))
                .select(*MESSAGE_KEY, "broker_ts",
                        J.as_string(J.member(F.col("_msg"), "type")).alias("op"), *es,
                        F.posexplode(J.as_array(J.member(F.col("_msg"), "data"))).alias("pos", "_row"))
                .where(J.is_object(F.col("_row"))))
    staged, f = J.Fields.add(exploded, F.col("_row"), INTEGER_FIELDS + texts, "_f_")
    return staged.select(
        *MESSAGE_KEY, F.col("pos").cast("int").alias("pos"), "broker_ts", "op",
        *[f.integer(n).alias(n) for n in INTEGER_FIELDS],
        *[f.text_or_number(n).alias(n) for n in texts], *(["es"] if with_state else []),
    )


def decoded_images(messages: DataFrame, with_state: bool = False) -> DataFrame:
    """Row images of the distinct messages of a feed."""
    return cdc_typed_rows(distinct_messages(messages), with_state)


def upsert_images(images: DataFrame) -> DataFrame:
    """Images that write a feature row: op exactly INSERT or UPDATE."""
    return images.where(F.col("op").isin("INSERT", "UPDATE"))


def event_time_watermark(images: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Attach ``event_time`` (create_at as epoch ms, UTC) and a watermark.

    No stateful operator reads the watermark, so late rows pass through; it
    only bounds the state of a downstream operator that might. A time outside
    the years 1 to 9999 gives a null ``event_time``.
    """
    out = images.withColumn("event_time", F.when(F.col("create_at").between(-62135596800000, 253402300799999), F.timestamp_millis("create_at")))
    if images.isStreaming:
        out = out.withWatermark("event_time", delay)
    return out


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         **options: str) -> DataFrame:
    """Stream the topic from its earliest offset with the message table's columns.

    Needs the Kafka connector on the cluster's classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
