"""Topic audits: check partition completeness and profile the fields that producers send."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    explode,
    schema_of_variant,
    when,
)

from candlemill.functions.json_records import RecordFormat, json_type, with_all_fields
from candlemill.operators.messages import payload_bytes, decode_payload


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Count messages, payload bytes, and missing and duplicate offsets per topic partition.

    Offsets are tracked in bitmaps of 32,768 bits, so each task shuffles a few bitmaps instead of every offset.
    """
    offset = col("topic_offset")
    buckets_df = messages.groupBy("topic_partition", bitmap_bucket_number(offset)).agg(
        count("*").alias("messages"),
        F.sum(payload_bytes()).alias("payload_bytes"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        bitmap_count(bitmap_construct_agg(bitmap_bit_position(offset))).alias(
            "offsets"
        ),
    )
    return buckets_df.groupBy("topic_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.max("last_offset") - F.min("first_offset") + 1 - F.sum("offsets")).alias(
            "missing_offsets"
        ),
        (F.sum("messages") - F.sum("offsets")).alias("repeated_offsets"),
    )


def profile_fields(messages: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Report the occurrence count, first and last send time, and handling of each payload field name and JSON type.

    A fixed schema hides schema drift from producers. ``handling`` exposes it: a field is ``read``, ``mistyped``
    (parsed as null), or ``ignored`` (not defined in the record format).
    """
    field_name = col("field_name")
    value_type = col("value_type")
    known_fields = [field for field, _ in record_format.values()]
    string_fields = [
        field for field, dtype in record_format.values() if dtype == "string"
    ]
    expected_type = when(field_name.isin(string_fields), "string").otherwise("number")
    is_valid_type = (value_type == expected_type) | (value_type == "null")

    parsed_df = with_all_fields(messages, decode_payload())
    fields_df = parsed_df.select(
        "sent_at", explode("fields").alias("field_name", "value")
    )
    schemas_df = fields_df.groupBy(
        field_name, schema_of_variant("value").alias("schema")
    ).agg(
        count("*").alias("occurrences"),
        F.min("sent_at").alias("first"),
        F.max("sent_at").alias("last"),
    )
    profile_df = schemas_df.groupBy(
        field_name, json_type(col("schema")).alias("value_type")
    ).agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first").alias("first_sent_at"),
        F.max("last").alias("last_sent_at"),
    )
    return profile_df.withColumn(
        "handling",
        when(~field_name.isin(known_fields), "ignored")
        .when(is_valid_type, "read")
        .otherwise("mistyped"),
    )
