"""Serialize and deserialize tasks and worker reports as keyed JSON records on broker topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    zeroifnull,
)

from seatpost.operators.delivery.policy import CHANNELS, channel_topic
from seatpost.operators.keyed import lookup_join, union_by_name, anti_join
from seatpost.operators.ordered import with_running_totals, running_count
from seatpost.sources.documents import JSON_TIMESTAMP_OPTIONS
from seatpost.sources.schemas import COLUMNS

RESULTS_TOPIC = "delivery.results"

RECORD_COLUMNS = list(COLUMNS["topic_records"])
TASK_FIELDS = COLUMNS["delivery_commands"]
REPORT_FIELDS = TASK_FIELDS | COLUMNS["delivery_results"]

_OPTIONAL_FIELDS = ("provider", "return_code", "retryable")

# Maps a declared type to the type Spark infers for its JSON value.
_JSON_TYPES = {"int": "BIGINT", "timestamp": "STRING"}
_RFC_3339 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def has_topic() -> Column:
    """Return whether a command's channel has a worker topic."""
    return col("channel").isin(*CHANNELS)


def is_report() -> Column:
    """Return whether a record is on the results topic."""
    return col("topic") == RESULTS_TOPIC


def build_unpublished_records(
    commands: DataFrame,
    results: DataFrame,
    num_partitions: int,
    published: DataFrame | None = None,
) -> DataFrame:
    """Build topic records for the reports and deduplicated tasks not yet in ``published``.

    Each topic is partitioned by notification id. Within a partition, offsets are ordered by
    ``seq`` for reports, and by timestamp and then attempt number for tasks.
    """

    def encode_records(df: DataFrame, topic: Column, sort_key: Column) -> DataFrame:
        value = to_json(
            struct("*"), JSON_TIMESTAMP_OPTIONS | {"ignoreNullFields": "true"}
        )
        return df.select(
            topic.alias("topic"),
            pmod(F.hash("notification_id"), lit(num_partitions)).alias(
                "topic_partition"
            ),
            col("notification_id").cast("string").alias("record_key"),
            value.alias("record_value"),
            sort_key.alias("position"),
            "attempt_num",
            "notification_id",
        )

    tasks = commands.where(has_topic()).distinct()
    partition_cols = ["topic", "topic_partition"]
    records = union_by_name(
        encode_records(tasks, channel_topic(col("channel")), unix_micros("ts")),
        encode_records(results, lit(RESULTS_TOPIC), col("seq")),
    )
    offset = col("place") - 1
    if published is not None:
        end_offsets = published.groupBy(partition_cols).agg(count("*").alias("end"))
        records = lookup_join(
            anti_join(records, published, ["topic", "record_value"]),
            end_offsets,
            partition_cols,
        )
        offset += zeroifnull("end")
    order = ["position", "attempt_num", "notification_id"]
    numbered = with_running_totals(
        records, partition_cols, order, place=running_count()
    )
    return numbered.withColumn("topic_offset", offset).select(RECORD_COLUMNS)


def decode_records(records: DataFrame) -> DataFrame:
    """Parse each record value into columns and add the validity flag ``sound``.

    A valid value is a JSON object that has all the required fields for its topic, with their
    declared types, and is consistent with the record's key and topic. Unknown fields are ignored.
    All parsed columns are null for invalid records.
    """
    # Wrapping the parse in a generator evaluates it once, regardless of downstream filters.
    parsed = records.select(
        "*", explode(array(try_parse_json("record_value"))).alias("json")
    )
    fields, is_valid = {}, lit(True)
    for name, data_type in REPORT_FIELDS.items():
        field_value = try_variant_get("json", f"$.{name}", "variant")
        json_type = coalesce(schema_of_variant(field_value), lit("VOID"))
        type_matches = json_type == _JSON_TYPES.get(data_type, data_type.upper())
        if data_type == "timestamp":
            type_matches &= field_value.try_cast("string").rlike(_RFC_3339)
        in_schema = is_report() | lit(name in TASK_FIELDS)
        fields[name] = when(in_schema & type_matches, field_value.try_cast(data_type))
        is_missing_optional = (json_type == "VOID") & lit(name in _OPTIONAL_FIELDS)
        is_valid &= col(name).isNotNull() | is_missing_optional | ~in_schema
    is_valid &= col("record_key") == col("notification_id").cast("string")
    is_valid &= is_report() | (
        has_topic() & (col("topic") == channel_topic(col("channel")))
    )
    validated = parsed.withColumns(fields).withColumn(
        "sound", is_valid.eqNullSafe(True)
    )
    output_fields = [when(col("sound"), col(name)).alias(name) for name in fields]
    return validated.select(*records.columns, *output_fields, "sound")


def with_key_position(decoded: DataFrame) -> DataFrame:
    """Add a 1-based ``key_position`` per topic and key to materialized ``decode_records`` output."""
    keys = ["topic", "record_key"]
    order = ["topic_partition", "topic_offset"]
    numbered = with_running_totals(
        decoded, keys, order, stand_in=decoded, key_position=running_count()
    )
    return numbered.select(
        *keys, "key_position", *order, "record_value", *REPORT_FIELDS
    )
