"""Export operators: time-mark and snapshot extracts, and publishing rows as topic records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.json_codec import encode_value
from quotelake.operators.sequencing import exclusive_running_max
from quotelake.schemas import BRONZE_TOPIC_BY_CLASS, GOLD_TOPIC_BY_CLASS


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if not isinstance(value, Column) else value


def stamped_between(source: DataFrame, after, before, ts_col: str = "updated_at") -> DataFrame:
    """Rows stamped strictly after ``after`` and strictly before ``before``, in no order.

    A ``None`` mark means "from the beginning".  The range predicate is
    pushed into the scan (Parquet row-group statistics or a JDBC ``WHERE``).
    Rows with a null stamp never match.
    """
    cond = F.col(ts_col).isNotNull()
    if after is not None:
        cond = cond & (F.col(ts_col) > _ts(after))
    if before is not None:
        cond = cond & (F.col(ts_col) < _ts(before))
    return source.where(cond)


def incremental_extract(source: DataFrame, after, before, ts_col: str = "updated_at") -> DataFrame:
    """The rows of :func:`stamped_between`, oldest first."""
    return stamped_between(source, after, before, ts_col).orderBy(ts_col)


def next_mark(extracted: DataFrame, after, ts_col: str = "updated_at"):
    """The mark after an extract: its largest stamp, or ``after`` when it returned nothing."""
    row = extracted.agg(F.max(ts_col).alias("m")).first()
    return row["m"] if row is not None and row["m"] is not None else after


def snapshot_extract(table: DataFrame, snapshot_id: int) -> DataFrame:
    """The whole table as it is, tagged with the poll's snapshot id."""
    return table.select(F.lit(snapshot_id).cast("long").alias("snapshot_id"), *table.columns)


def snapshot_polls(table: DataFrame, snapshot_ids: list[int]) -> DataFrame:
    """One full copy of the table per poll."""
    return reduce(DataFrame.unionByName, [snapshot_extract(table, s) for s in snapshot_ids])


def topic_for_class(class_col: Column, mapping: dict[str, str], normalize: bool) -> Column:
    """The topic of a class; normalized classes are trimmed and upper-cased first."""
    c = F.upper(F.trim(class_col)) if normalize else class_col
    expr = None
    for cls, topic in mapping.items():
        expr = F.when(c == cls, topic) if expr is None else expr.when(c == cls, topic)
    return expr


def topic_publish(
    rows: DataFrame,
    mapping: dict[str, str] = BRONZE_TOPIC_BY_CLASS,
    normalize_class: bool = True,
    extra: list[str] | None = None,
) -> DataFrame:
    """Records (topic, key, value) for the rows whose class maps to a topic.

    The value is the whole row as a schemaless JSON object; other classes
    (null included) are not published.
    """
    value = encode_value(rows)
    topic = topic_for_class(F.col("bond_class"), mapping, normalize_class)
    return (
        rows.select(topic.alias("topic"), *(extra or []), F.lit(None).cast("string").alias("key"), value.alias("value"))
        .where(F.col("topic").isNotNull())
    )


def bronze_incremental_export(bronze: DataFrame, after, before, ts_col: str = "updated_at") -> DataFrame:
    """Publish the bronze rows of a time window to their class topics, oldest first."""
    window = incremental_extract(bronze, after, before, ts_col)
    return topic_publish(window, extra=[ts_col]).orderBy(ts_col).drop(ts_col)


def gold_snapshot_export(gold: DataFrame, snapshot_ids: list[int]) -> DataFrame:
    """One poll per snapshot id: every gold row of an exactly named class to its gold topic."""
    polls = []
    for sid in snapshot_ids:
        published = topic_publish(gold, GOLD_TOPIC_BY_CLASS, normalize_class=False)
        polls.append(published.select("topic", F.lit(sid).cast("long").alias("snapshot_id"), "key", "value"))
    return reduce(DataFrame.unionByName, polls)


def load_marks(bronze: DataFrame, load_col: str = "load_id", ts_col: str = "updated_at", start=None) -> DataFrame:
    """Per load: the mark it is polled from (the largest stamp of ``start`` and all earlier loads) and the one after it."""
    per_load = bronze.groupBy(load_col).agg(F.max(ts_col).alias("_load_max"))
    earlier = exclusive_running_max(per_load, load_col, "_load_max", "_earlier")
    before = F.greatest("_earlier", F.lit(start).cast("timestamp"))
    return earlier.select(load_col, before.alias("mark_before"), F.greatest(before, "_load_max").alias("mark_after"))


def resumable_extract_rows(bronze: DataFrame, load_col: str = "load_id", ts_col: str = "updated_at",
                           start=None) -> DataFrame:
    """The rows a strict time-mark export sends when polled after every load.

    A row of load L goes out when its stamp is not null and exceeds every
    stamp of the loads before L, which is the mark after the previous poll.
    ``start`` is the mark before the first load, if there is one.
    This computes the outcome of all polls at once, exactly; see
    :mod:`quotelake.plans.marks` for the poll itself with a durable mark.
    """
    marks = load_marks(bronze, load_col, ts_col, start).select(load_col, "mark_before")
    joined = bronze.join(marks, load_col, "inner")
    sent = F.col(ts_col).isNotNull() & (F.col("mark_before").isNull() | (F.col(ts_col) > F.col("mark_before")))
    return joined.where(sent).select(*bronze.columns)


def extract_loss_audit(bronze: DataFrame, load_col: str = "load_id", ts_col: str = "updated_at") -> DataFrame:
    """Per load: rows, rows a strict mark misses (stamp not after earlier loads'), and null stamps."""
    marks = load_marks(bronze, load_col, ts_col)
    stamp = F.col(ts_col)
    return (
        bronze.select(load_col, ts_col)
        .join(marks, load_col, "inner")
        .groupBy(load_col)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(stamp.isNotNull() & (stamp <= F.col("mark_before"))).cast("long").alias("n_missed"),
            F.count_if(stamp.isNull()).cast("long").alias("n_null_stamp"),
        )
    )
