"""The FX topic: reading it (Kafka or files holding the same columns) and
decoding each message's JSON text into a string map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger import schemas

PAYLOAD_TYPE = "map<string,string>"


def decode_fx_messages(messages: DataFrame) -> DataFrame:
    """Add ``payload``: the message's JSON object as a map from key to text.

    Null for null, empty or malformed text and for JSON that is not an object.
    Keys are kept exactly as written. JSON strings map to their content, JSON
    null to null, nested objects and arrays to their JSON text, and numbers to
    Spark's decimal text of the same value (``1E5`` reads ``100000.0``). A key
    that is repeated keeps its last value.
    """
    # The parser ignores what follows a value. In an array between the text and
    # its checksum, the checksum only comes second if the text is one value.
    strict, check = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}, F.md5("value")
    closed = F.from_json(F.concat(F.lit("["), "value", F.lit(',"'), check, F.lit('"]')), "array<string>", strict)
    decoded = messages.withColumn("payload", F.when((F.size(closed) == 2) & (closed[1] == check), F.from_json("value", PAYLOAD_TYPE, strict)))
    payload, keys = F.col("payload"), F.array_distinct(F.map_keys("payload"))
    last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(payload), lambda e: e["key"] == k), -1)["value"])
    return decoded.withColumn("payload", F.when(F.size(keys) < F.size(payload), F.map_from_arrays(keys, last)).otherwise(payload))


def accepted_fx_messages(decoded: DataFrame) -> DataFrame:
    """Messages that are JSON objects with ``timestamp`` and at least one other key."""
    p = F.col("payload")
    return decoded.where(p.isNotNull() & F.map_contains_key(p, "timestamp") & (F.size(p) > 1))


def filter_fx_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages with the input columns only."""
    return accepted_fx_messages(decode_fx_messages(messages)).select(*messages.columns)


def read_fx_topic(spark: SparkSession, *, path: str | None = None,
                  kafka_options: dict[str, str] | None = None,
                  streaming: bool = False) -> DataFrame:
    """Read the FX topic from its earliest offset, with a declared schema.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` ...) the
    Kafka source is used and its columns are renamed to the topic columns;
    otherwise ``path`` holds Parquet files with the same four columns.
    """
    if kafka_options:
        reader = spark.readStream if streaming else spark.read
        raw = (reader.format("kafka").options(**kafka_options)
               .option("startingOffsets", "earliest").load())
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("give a path or kafka_options")
    if streaming:
        from fxledger.sources.tables import read_stream
        return read_stream(spark, path, schemas.FX_MESSAGES)
    return spark.read.schema(schemas.FX_MESSAGES).parquet(path)


# Reference SQL (DuckDB) for the accepted FX messages, over ``fx_feed``.
FILTER_FX_MESSAGES_SQL = """
SELECT msg_offset, topic_partition, received_at AT TIME ZONE 'UTC' AS received_at, value
FROM fx_feed
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
  AND json_exists(value, '$.timestamp') AND json_array_length(json_keys(value)) > 1
"""
