"""Topic audits: malformed messages, offsets, schema drift and reconciliation with the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import action_time, happened_between
from hourlake.functions.clock import epoch_ms, partition_keys
from hourlake.functions.json_text import infer_field_types, normalize_json_values
from hourlake.operators.etl import to_lake_rows
from hourlake.operators.salting import lookup_join
from hourlake.operators.wire import (
    filter_malformed_messages,
    repair_messages,
    decode_valid_actions,
)
from hourlake.schemas import ACTION_FIELDS, EVENT_COLUMNS
from hourlake.session import cut_lineage


def find_strict_mode_failures(messages: DataFrame) -> DataFrame:
    """Find where strict ingestion would fail in each topic partition and count blocked messages.

    Messages are decoded once, to find the first malformed offset. Every earlier message is valid
    or a tombstone, so the second pass only has to count.
    """
    stop_offsets = cut_lineage(
        filter_malformed_messages(messages)
        .groupBy("partition_id")
        .agg(F.min("msg_offset").alias("stop_offset"), F.count("*").alias("malformed"))
    )
    is_before_stop = F.coalesce(F.col("msg_offset") < F.col("stop_offset"), F.lit(True))
    return (
        lookup_join(messages, stop_offsets, ["partition_id"], stop_offsets.count())
        .groupBy("partition_id")
        .agg(
            F.min("stop_offset").alias("stop_offset"),
            F.count_if(is_before_stop & F.col("value").isNotNull()).alias(
                "passed_count"
            ),
            F.count_if(is_before_stop & F.col("value").isNull()).alias(
                "tombstone_count"
            ),
            F.count_if(~is_before_stop).alias("blocked_count"),
            F.coalesce(F.min("malformed"), F.lit(0)).alias("malformed_count"),
        )
    )


def summarize_malformed_messages(messages: DataFrame) -> DataFrame:
    """Count malformed messages by reason, with send time ranges to help trace the faulty producer.

    The ``reason`` is ``not_an_object``, which cannot be repaired, or ``wrong_type``, which is
    counted once for each numeric field with a type mismatch.
    """
    reason = F.when(F.col("field_name").isNull(), "not_an_object").otherwise(
        "wrong_type"
    )
    return (
        repair_messages(filter_malformed_messages(messages))
        .select("sent_at", F.explode_outer("misfits").alias("field_name"))
        .groupBy(reason.alias("reason"), "field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.unix_millis(F.min("sent_at")).alias("first_sent_ms"),
            F.unix_millis(F.max("sent_at")).alias("last_sent_ms"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count offset gaps, tombstones and resent messages for each topic partition.

    A message counts as resent if its value was sent earlier, in any partition.
    """
    partition_stats = messages.groupBy("partition_id").agg(
        F.count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("value").alias("value_count"),
    )
    offset_span = F.col("last_offset") - F.col("first_offset")
    return (
        partition_stats.join(_count_offset_runs(messages), "partition_id")
        .join(_count_first_occurrences(messages), "partition_id", "left")
        .select(
            "partition_id",
            "message_count",
            "first_offset",
            "last_offset",
            (F.col("runs") - 1).alias("gap_count"),
            (offset_span - F.col("message_count") + 1).alias("missing_offsets"),
            (F.col("message_count") - F.col("value_count")).alias("tombstone_count"),
            (F.col("value_count") - F.coalesce("first_sends", F.lit(0))).alias(
                "resent_count"
            ),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and send time range for each top-level field name and JSON type.

    All standard JSON objects are included, whether or not they match the declared schema. For
    duplicate keys, the last occurrence is used. Messages with the same structure are parsed once.
    """
    structures = messages.groupBy(
        normalize_json_values(F.col("value")).alias("skeleton")
    ).agg(
        F.count("*").alias("messages"),
        F.min("sent_at").alias("first"),
        F.max("sent_at").alias("last"),
    )
    exploded_fields = structures.withColumn("digest", F.sha2("skeleton", 256)).select(
        "*", F.posexplode(infer_field_types(F.col("skeleton"))).alias("at", "member")
    )
    field_types = exploded_fields.groupBy(
        "digest", "messages", "first", "last", F.col("member.name").alias("field_name")
    ).agg(F.max_by("member.type", "at").alias("json_type"))
    is_declared = F.col("field_name").isin(*ACTION_FIELDS).alias("declared")
    return field_types.groupBy("field_name", "json_type", is_declared).agg(
        F.sum("messages").alias("message_count"),
        F.unix_millis(F.min("first")).alias("first_sent_ms"),
        F.unix_millis(F.max("last")).alias("last_sent_ms"),
    )


def reconcile(
    messages: DataFrame, actions: DataFrame, start: str, end: str
) -> DataFrame:
    """Count matched, topic-only and lake-only events per hour from ``start`` up to ``end``.

    Duplicates count: an event sent twice and stored once is one match and one topic-only event.
    With exactly-once delivery, both ``topic_only_count`` and ``lake_only_count`` are zero.
    """
    event_counts = (
        to_lake_rows(decode_valid_actions(messages))
        .withColumn("in_topic", F.lit(True))
        .unionByName(actions.withColumn("in_topic", F.lit(False)))
        .filter(happened_between(epoch_ms(start), epoch_ms(end)))
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count_if("in_topic").alias("sent"),
            F.count_if(~F.col("in_topic")).alias("landed"),
        )
    )
    matched_count = F.least("sent", "landed")
    return event_counts.groupBy(*partition_keys(action_time())).agg(
        F.sum(matched_count).alias("matched_count"),
        F.sum(F.col("sent") - matched_count).alias("topic_only_count"),
        F.sum(F.col("landed") - matched_count).alias("lake_only_count"),
    )


def _count_first_occurrences(messages: DataFrame) -> DataFrame:
    """Count the distinct values whose earliest occurrence is in each topic partition.

    Values are compared by SHA-256 digest to avoid shuffling the full payloads.
    """
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy(F.unhex(F.sha2("value", 256)))
        .agg(F.min(F.struct("sent_at", "partition_id")).alias("first"))
        .groupBy("first.partition_id")
        .agg(F.count("*").alias("first_sends"))
    )


def _count_offset_runs(messages: DataFrame) -> DataFrame:
    """Count the ``runs`` of consecutive offsets in each topic partition, without sorting.

    Each offset toggles a bit at both of its boundaries. Shared boundaries cancel under XOR, leaving
    two set bits per run. The bits are packed into 64-bit words, and only those are shuffled.
    """
    offset = F.col("msg_offset")
    boundary = F.col("edge")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), boundary.bitwiseAND(63).cast("int")
    )
    return (
        messages.select(
            "partition_id", F.explode(F.array(offset - 1, offset)).alias("edge")
        )
        .groupBy("partition_id", F.shiftright(boundary, 6))
        .agg(F.bit_xor(bit_mask).alias("word"))
        .groupBy("partition_id")
        .agg(F.shiftright(F.sum(F.bit_count("word")), 1).alias("runs"))
    )
