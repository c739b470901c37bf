"""Operators over topic records: dedup, decoding, schema checks, snapshots and sink positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json_codec as J
from quotelake.operators.sequencing import exclusive_running_max
from quotelake.schemas import BRONZE_TOPIC_BY_CLASS, GOLD_COLUMNS, GOLD_TOPIC_BY_CLASS, MEASURES
from quotelake.session import checkpoint_root

RECORD_KEY = ["topic", "partition", "offset"]

# Declared field kinds of a bronze record value.
BRONZE_VALUE_FIELDS = [(m, "number") for m in MEASURES] + [("bond_class", "string"), ("updated_at", "integer")]
BRONZE_VALUE_DATES = [("maturity_date", "days"), ("quote_date", "days")]
# Declared field kinds of a gold record value.
GOLD_VALUE_FIELDS = [("base_date", "days"), ("bond_class", "string"), ("n_records", "integer")] + [
    (c, "number") for c in GOLD_COLUMNS[3:]
]


def topic_record_dedup(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); redelivered copies are identical."""
    return records.dropDuplicates(RECORD_KEY)


def decode_field(fields: Column, name: str, kind: str) -> Column:
    """One field of a parsed record value, converted only when its JSON type is ``kind``."""
    if kind == "number":
        return J.number_field(fields, name)
    if kind == "string":
        return J.string_field(fields, name)
    if kind == "integer":
        return J.integer_field(fields, name)
    if kind == "millis":
        return J.epoch_millis_field(fields, name)
    if kind == "days":
        return J.epoch_days_field(fields, name)
    raise ValueError(kind)


def _bronze_records(records: DataFrame, topics: list[str] | None) -> DataFrame:
    """The records of the bronze topics, once each, with their value parsed into ``_f`` (null if it is no object)."""
    topics = topics or list(BRONZE_TOPIC_BY_CLASS.values())
    recs = topic_record_dedup(records.where(F.col("topic").isin(*topics)))
    return recs.select(*RECORD_KEY, J.parse_object_once("value").alias("_f"))


def _bronze_fields() -> list[Column]:
    spec = [(m, "number") for m in MEASURES] + [("bond_class", "string"), ("updated_at", "millis")] + BRONZE_VALUE_DATES
    return [decode_field(F.col("_f"), n, k).alias(n) for n, k in spec]


def json_decode(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Typed bronze fields of each record; wrong JSON types give null for that field only."""
    return _bronze_records(records, topics).select(*RECORD_KEY, *_bronze_fields())


def exported_bronze_rows(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """The bronze rows that were exported: one per record whose value is a JSON object."""
    return _bronze_records(records, topics).where(F.col("_f").isNotNull()).select(*_bronze_fields())


def checked_records(
    records: DataFrame, topic: str = "quotes.bronze.pre", declared: list[tuple[str, str]] = BRONZE_VALUE_FIELDS
) -> DataFrame:
    """Check each record against a declared schema under full compatibility.

    Accepted: a JSON object whose declared fields are each absent, null or
    of the declared type; extra fields are dropped.  Rejected records keep
    their position and get null fields; only they carry their raw ``value``.
    """
    recs = topic_record_dedup(records.where(F.col("topic") == topic))
    f = F.col("_f")
    ok = f.isNotNull()
    for name, kind in declared:
        ok = ok & J.field_conforms(f, name, kind)
    out = []
    for name, kind in declared:
        val = decode_field(f, name, "millis" if kind == "integer" and name == "updated_at" else kind)
        out.append(F.when(F.col("accepted"), val).alias(name))
    return (
        recs.select("partition", "offset", "value", J.parse_object("value").alias("_f"))
        .withColumn("accepted", F.coalesce(ok, F.lit(False)))
        .select("partition", "offset", "accepted", *out, F.when(~F.col("accepted"), F.col("value")).alias("value"))
    )


def sink_schema_compat(
    records: DataFrame, topic: str = "quotes.bronze.pre", declared: list[tuple[str, str]] = BRONZE_VALUE_FIELDS
) -> DataFrame:
    """:func:`checked_records` without the raw values."""
    return checked_records(records, topic, declared).drop("value")


def split_by_compat(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records projected on the declared schema, rejected positions) from :func:`sink_schema_compat`."""
    accepted = checked.where(F.col("accepted")).drop("accepted")
    rejected = checked.where(~F.col("accepted")).select("partition", "offset")
    return accepted, rejected


def topic_schema_infer(records: DataFrame) -> DataFrame:
    """Per topic, field name and JSON type: how many records carry that field with that type."""
    recs = topic_record_dedup(records).select("topic", J.parse_object("value").alias("_f")).where(F.col("_f").isNotNull())
    exploded = recs.select("topic", F.explode("_f").alias("field_name", "_v"))
    return exploded.groupBy("topic", "field_name", J.json_type(F.col("_v")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def _comparable_fields(fields: Column, keys: list[str]) -> Column:
    """The fields of a parsed object but its keys, as (name, value) pairs in name order.

    Equal numbers compare equal however they are written; a null field is like a missing one.
    """
    rest = F.map_filter(fields, lambda name, value: ~name.isin(*keys) & (J.json_type(value) != "null"))
    number = lambda value: F.call_function("try_variant_get", value, F.lit("$"), F.lit("double")).cast("string")
    plain = lambda _, value: F.when(J.json_type(value) == "number", number(value)).otherwise(F.to_json(value))
    return F.array_sort(F.map_entries(F.transform_values(rest, plain)))


def _gold_records(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Deduplicated gold records with their decoded gold fields (objects with a date and class only)."""
    topics = topics or list(GOLD_TOPIC_BY_CLASS.values())
    recs = topic_record_dedup(records.where(F.col("topic").isin(*topics)))
    decoded = recs.withColumn("_f", J.parse_object("value")).select(
        *RECORD_KEY, "published_at", "value",
        *[decode_field(F.col("_f"), n, k).alias(n) for n, k in GOLD_VALUE_FIELDS],
        _comparable_fields(F.col("_f"), ["base_date", "bond_class"]).alias("fields"),
    )
    return decoded.where(F.col("base_date").isNotNull() & F.col("bond_class").isNotNull())


def gold_latest_snapshot(records: DataFrame) -> DataFrame:
    """The current gold table: per (base_date, bond_class) the newest record's fields.

    Newest is the latest ``published_at``, then the larger partition, then the
    larger offset.  ``max_by`` is a partial aggregate, so many snapshots of a
    key are reduced on the map side.
    """
    gold = _gold_records(records)
    order = F.struct("published_at", "partition", "offset")
    payload = F.struct(*[c for c in GOLD_COLUMNS[2:]])
    latest = gold.groupBy("base_date", "bond_class").agg(F.max_by(payload, order).alias("_p"))
    return latest.select("base_date", "bond_class", *[F.col(f"_p.{c}").alias(c) for c in GOLD_COLUMNS[2:]])


def gold_change_feed(records: DataFrame) -> DataFrame:
    """Inserted, updated and deleted daily rows between consecutive gold snapshots.

    A snapshot is the records of one (topic, partition, published_at).  Each
    snapshot is matched with the one before it in the same topic partition on
    (base_date, bond_class); the predecessor of every snapshot comes from a
    block-wise running maximum, so a busy partition is never handled by one
    task alone.
    """
    part = ["topic", "partition"]
    key = ["base_date", "bond_class"]
    gold = _gold_records(records)
    payload = F.struct("fields", "value")
    rows = gold.groupBy(*part, "published_at", *key).agg(F.max_by(payload, F.col("offset")).alias("_p"))
    # The snapshot rows feed the snapshot chain and both sides of the comparison; a
    # reliable checkpoint in the shared folder decodes the records once and survives
    # lost executors.
    checkpoint_root(records.sparkSession)
    rows = rows.checkpoint()
    snaps = rows.select(*part, "published_at").distinct().withColumn("_ts", F.unix_micros("published_at"))
    stamps = records.where(F.col("topic").isin(*GOLD_TOPIC_BY_CLASS.values())).select(
        F.unix_micros("published_at").alias("_ts")
    )
    chained = exclusive_running_max(
        snaps, "_ts", "published_at", "prev_at", partition_by=part, splits_source=stamps
    ).drop("_ts")
    successor = chained.where(F.col("prev_at").isNotNull()).select(
        *part, F.col("prev_at").alias("published_at"), F.col("published_at").alias("next_at")
    )
    cur = rows.select(*part, "published_at", *key, F.col("_p").alias("cur"))
    prev = rows.join(successor, part + ["published_at"], "inner").select(
        *part, F.col("next_at").alias("published_at"), *key, F.col("_p").alias("prev")
    )
    both = cur.join(prev, part + ["published_at"] + key, "full_outer")
    same = F.col("cur.fields").eqNullSafe(F.col("prev.fields"))
    change = (
        F.when(F.col("prev").isNull(), "insert")
        .when(F.col("cur").isNull(), "delete")
        .when(~same, "update")
    )
    return both.select(
        *part, "published_at", *key, change.alias("change"),
        F.when(F.col("cur").isNotNull(), F.col("cur.value")).alias("value"),
    ).where(F.col("change").isNotNull())


def sink_positions(commits: DataFrame) -> DataFrame:
    """The position in force per (sink, topic, partition): the latest commit, ties to the larger offset."""
    return commits.groupBy("sink_name", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("position"),
        F.max("committed_at").alias("committed_at"),
    )


def sink_resume(records: DataFrame, commits: DataFrame) -> DataFrame:
    """What each sink copies after a restart: records at or above its position, once per offset."""
    positions = sink_positions(commits)
    recs = topic_record_dedup(records.where(F.col("value").isNotNull())).select("topic", "partition", "offset", "value")
    return (
        recs.join(positions, ["topic", "partition"], "inner")
        .where(F.col("offset") >= F.col("position"))
        .select("sink_name", "topic", "partition", "offset", "value")
    )


def sink_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per sink partition: committed position, end offset and records still to copy."""
    positions = sink_positions(commits)
    offsets = records.select("topic", "partition", "offset").distinct()
    ends = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    behind = (
        offsets.join(positions, ["topic", "partition"], "inner")
        .where(F.col("offset") >= F.col("position"))
        .groupBy("sink_name", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("n_behind"))
    )
    return (
        positions.join(ends, ["topic", "partition"], "left")
        .join(behind, ["sink_name", "topic", "partition"], "left")
        .select(
            "sink_name", "topic", "partition", "position",
            F.coalesce("end_offset", F.lit(0)).cast("long").alias("end_offset"),
            F.coalesce("n_behind", F.lit(0)).cast("long").alias("n_behind"),
        )
    )


def lake_reconcile(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Bronze rows against distinct exported bronze records per class and day."""
    cls = F.upper(F.trim("bond_class"))
    source = (
        bronze.where(F.col("updated_at").isNotNull() & cls.isin(*BRONZE_TOPIC_BY_CLASS))
        .groupBy(cls.alias("bond_class"), F.to_date("updated_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_source"))
    )
    class_of_topic = None
    for c, t in BRONZE_TOPIC_BY_CLASS.items():
        class_of_topic = F.when(F.col("topic") == t, c) if class_of_topic is None else class_of_topic.when(F.col("topic") == t, c)
    recs = topic_record_dedup(records.where(F.col("topic").isin(*BRONZE_TOPIC_BY_CLASS.values())))
    stamped = recs.select(
        class_of_topic.alias("bond_class"),
        J.epoch_millis_field(J.parse_object("value"), "updated_at").alias("_ts"),
    ).where(F.col("_ts").isNotNull())
    topic_side = stamped.groupBy("bond_class", F.to_date("_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_topic"))
    both = source.join(topic_side, ["bond_class", "day"], "full_outer")
    return both.select(
        "bond_class", "day",
        F.coalesce("n_source", F.lit(0)).cast("long").alias("n_source"),
        F.coalesce("n_topic", F.lit(0)).cast("long").alias("n_topic"),
    ).withColumn("n_diff", F.col("n_source") - F.col("n_topic"))



def gold_export_reconcile(records: DataFrame, gold: DataFrame) -> DataFrame:
    """The newest exported gold row of each day and class against gold recomputed now.

    Only exactly named classes are exported, so only those are compared.
    Counts are 0 on the side that lacks the key; ``n_diff`` is current minus
    exported, and ``buy_rate_diff`` the difference of the mean buy rates.
    """
    exported = gold_latest_snapshot(records).select(
        "base_date", "bond_class", F.col("n_records").alias("n_exported"), F.col("avg_buy_rate").alias("_e_buy")
    )
    current = gold.where(F.col("bond_class").isin(*GOLD_TOPIC_BY_CLASS)).select(
        "base_date", "bond_class", F.col("n_records").alias("n_current"), F.col("avg_buy_rate").alias("_c_buy")
    )
    both = exported.join(current, ["base_date", "bond_class"], "full_outer")
    return both.select(
        "base_date", "bond_class",
        F.coalesce("n_exported", F.lit(0)).cast("long").alias("n_exported"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        (F.coalesce("n_current", F.lit(0)) - F.coalesce("n_exported", F.lit(0))).cast("long").alias("n_diff"),
        (F.col("_c_buy") - F.col("_e_buy")).alias("buy_rate_diff"),
    )
