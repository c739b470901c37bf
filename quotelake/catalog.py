"""Named queries over a folder of the pipeline's Parquet tables.

Each function takes a session and the folder holding ``quote_files``,
``quote_lines``, ``bronze_quotes``, ``topic_records`` and
``offset_commits``, and returns a DataFrame.  Queries that write tables
(appends, overwrites, lakes, streams) do so under a fresh folder inside the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas as S
from quotelake.functions.spread import spread_pct as spread_expr
from quotelake.functions import json_codec as jc
from quotelake.operators import aggregates as agg
from quotelake.operators import audits as aud
from quotelake.operators import bonds
from quotelake.operators import cleaning as clean
from quotelake.operators import ingest as ing
from quotelake.operators import export as exp
from quotelake.operators import quality as qual
from quotelake.operators import topics as tp
from quotelake.plans import layers, marks, sinks
from quotelake.plans.export import lake_export as export_poll
from quotelake.plans.restore import restore_tables
from quotelake.session import read_table, table_path, work_dir
from quotelake.sources import lake
from quotelake.sources import quote_files as qf
from quotelake.sources.tables import overwrite_table, read_parquet
from quotelake.streaming import gold as sg
from quotelake.streaming import ingest as si
from quotelake.streaming import topics as st


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_quotes")


def _files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "quote_files"), read_table(spark, tables_dir, "quote_lines")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.silver_clean(_bronze(spark, tables_dir))


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.gold_daily_metrics(_silver(spark, tables_dir))


# ---------------------------------------------------------------- silver

def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with every required value present (no null, no NaN measure)."""
    return clean.drop_incomplete(_bronze(spark, tables_dir))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bronze rows over the seven ingest columns, stamp included."""
    return clean.dedup_rows(_bronze(spark, tables_dir).select(*S.BRONZE_COLUMNS))


def derive_base_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze stamp with its UTC calendar day."""
    return clean.derive_base_date(_bronze(spark, tables_dir).select("updated_at"))


def cast_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both business dates typed, quote date renamed base_date."""
    return clean.cast_dates(_bronze(spark, tables_dir).select(*S.DATE_FIELDS))


def normalize_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze class text next to its untrimmed upper case."""
    return clean.normalize_upper(_bronze(spark, tables_dir).select("bond_class"), out="class_upper")


def spread_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row buy/sell rate spread in percent of the buy rate."""
    return _bronze(spark, tables_dir).select("buy_rate", "sell_rate", spread_expr().alias("spread_pct"))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver on the ingest basis, written as the silver table and read back."""
    base = work_dir(spark, "silver_clean")
    layers.run_silver(spark, _bronze(spark, tables_dir), f"{base}/silver", "ingest", f"{base}/silver_counts")
    return read_parquet(spark, f"{base}/silver")


def silver_canonical_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with one spelling per bond class, written over the stored silver table."""
    path = f"{work_dir(spark, 'silver_canonical_class')}/silver"
    overwrite_table(clean.silver_canonical_class(_bronze(spark, tables_dir)), path)
    return read_parquet(spark, path)


def silver_clean_quote_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver on the quote basis, written as the silver table and read back."""
    path = f"{work_dir(spark, 'silver_clean_quote_basis')}/silver"
    layers.run_silver(spark, _bronze(spark, tables_dir), path, "quote")
    return read_parquet(spark, path)


def silver_clean_reload_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver that keeps a reloaded quote once, with its first stamp."""
    path = f"{work_dir(spark, 'silver_clean_reload_safe')}/silver"
    overwrite_table(clean.silver_clean_reload_safe(_bronze(spark, tables_dir)), path)
    return read_parquet(spark, path)


# ---------------------------------------------------------------- gold

def gold_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily gold table (ingest basis), overwritten and returned in key order."""
    path = f"{work_dir(spark, 'gold_daily_metrics')}/gold"
    layers.run_gold(spark, _silver(spark, tables_dir), path)
    return layers.read_gold(spark, path)


def gold_daily_metrics_quote_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily gold table by quote date, overwritten and returned in key order."""
    path = f"{work_dir(spark, 'gold_daily_metrics_quote_basis')}/gold"
    layers.run_gold(spark, clean.silver_clean_quote_basis(_bronze(spark, tables_dir)), path)
    return layers.read_gold(spark, path)


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per load day and class."""
    return agg.group_count(_silver(spark, tables_dir))


def group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted means of the five measures per load day and class."""
    return agg.group_means(_silver(spark, tables_dir))


def group_spread_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-quote spread per load day and class."""
    return agg.group_spread_pct(_silver(spark, tables_dir))


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows in (base_date, bond_class) order."""
    return agg.sort_rows(_gold(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five gold rows in key order."""
    return agg.preview_rows(_gold(spark, tables_dir), 5)


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold computed by SQL text over silver registered as a view."""
    return agg.sql_over_view(spark, _silver(spark, tables_dir), "silver_quotes")


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, cleaned and aggregated per class."""
    bronze = _bronze(spark, tables_dir)
    silver = clean.silver_clean(bronze)
    gold = agg.gold_daily_metrics(silver)
    return agg.row_count_audit([
        ("read", bronze, F.col("bond_class")),
        ("cleaned", silver, F.upper("bond_class")),
        ("aggregated", gold, F.upper("bond_class")),
    ])


def gold_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold per quote date, class and maturity: the daily series of each bond."""
    silver = clean.silver_clean_quote_basis(_bronze(spark, tables_dir))
    return agg.gold_daily_metrics(silver, ["base_date", "bond_class", "maturity_date"])


def spread_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile spread per load day and class."""
    return agg.spread_quantiles_approx(_silver(spark, tables_dir))


# ---------------------------------------------------------------- bonds

def bond_daily_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bond's standing quote per date and its change since the date before."""
    return bonds.daily_moves(_bronze(spark, tables_dir))


def quote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every quote and the time it was in force."""
    return bonds.quote_history(_bronze(spark, tables_dir))


def yield_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's buy rate per class at terms of two, five and ten years."""
    return bonds.yield_curve(_bronze(spark, tables_dir))


def breakeven_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inflation each day's quotes imply, per maturity."""
    return bonds.breakeven_inflation(_bronze(spark, tables_dir))


def holding_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a buyer of each bond earned by selling after one month, six months or a year."""
    return bonds.holding_returns(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- files to bronze

def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quote rows of every well-formed line of files with the expected header.

    The files skipped for a wrong header are written to a report first.
    """
    files, lines = _files(spark, tables_dir)
    overwrite_table(qf.rejected_files(files, lines), f"{work_dir(spark, 'csv_scan')}/rejected_files")
    return qf.csv_scan(files, lines).drop("run_at")


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw field text of well-formed lines under the working column names."""
    files, lines = _files(spark, tables_dir)
    return qf.rename_columns(qf.raw_fields(qf.well_formed_lines(files, lines))).drop("run_at")


def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five measures of each well-formed line read as decimal-comma numbers."""
    return qf.csv_scan(*_files(spark, tables_dir)).select("file_id", "line_no", *S.MEASURES)


def parse_dayfirst_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maturity and quote dates of each well-formed line read day first."""
    return qf.csv_scan(*_files(spark, tables_dir)).select("file_id", "line_no", *S.DATE_FIELDS)


def project_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """csv_scan rows reduced to the five measures."""
    return ing.project_measures(qf.csv_scan(*_files(spark, tables_dir)))


def classify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each csv_scan row labelled with its class by exact bond name."""
    return ing.classify_rows(qf.csv_scan(*_files(spark, tables_dir))).select("file_id", "line_no", "bond_name", "bond_class")


def split_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the two wanted classes, stored partitioned by class and read back."""
    files, lines = _files(spark, tables_dir)
    rows = layers.wanted_rows(files, lines).select("file_id", "line_no", "bond_class", *S.MEASURES)
    path = f"{work_dir(spark, 'split_by_class')}/by_class"
    overwrite_table(rows, path, partition_by=["bond_class"])
    return read_parquet(spark, path).select("file_id", "line_no", "bond_class", *S.MEASURES)


def _sequence_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wanted rows with their sequence stamps; numbering reads the rows twice, so they are parsed and written first."""
    rows = layers.wanted_rows(*_files(spark, tables_dir)).select("file_id", "line_no", "run_at", "bond_class")
    path = f"{work_dir(spark, 'sequence_stamps')}/rows"
    rows.write.parquet(path)
    return ing.stamp_sequence_time(read_parquet(spark, path, rows.schema))


def stamp_sequence_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulated load stamps: run − 1 h + 100 ms per earlier row of the class in the file."""
    return _sequence_stamps(spark, tables_dir).select("file_id", "line_no", "bond_class", "updated_at")


def stamp_batch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load stamp per file: its run time."""
    files, lines = _files(spark, tables_dir)
    return ing.stamp_batch_time(layers.wanted_rows(files, lines)).select(
        "file_id", "line_no", "bond_class", "updated_at"
    )


def _ingest(spark: SparkSession, tables_dir: str, name: str, basis: str) -> DataFrame:
    files, lines = _files(spark, tables_dir)
    base = work_dir(spark, name)
    layers.run_bronze_ingest(spark, files, lines, f"{base}/bronze", 1, f"{base}/reports", basis)
    cols = S.BRONZE_COLUMNS if basis == "ingest" else S.BRONZE_QUOTE_COLUMNS
    return read_parquet(spark, f"{base}/bronze").select(*cols)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows one ingest-basis load appends to bronze, read back from the table."""
    return _ingest(spark, tables_dir, "bronze_ingest", "ingest")


def bronze_ingest_quote_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows one quote-basis load appends to bronze, read back from the table."""
    return _ingest(spark, tables_dir, "bronze_ingest_quote_basis", "quote")


def rejected_file_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of files whose header has the right names in another order or case, appended to bronze once."""
    base = work_dir(spark, "rejected_file_reload")
    return layers.reload_rejected_files(spark, *_files(spark, tables_dir), f"{base}/bronze", 1, f"{base}/reports")


def schema_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and unparsable counts per declared column."""
    return qual.schema_validate(*_files(spark, tables_dir))


def quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with the first reason that applies, as written by the load that takes the valid ones to bronze."""
    files, lines = _files(spark, tables_dir)
    base = work_dir(spark, "quarantine_invalid")
    load = layers.run_bronze_ingest(spark, files, lines, f"{base}/bronze", 1, f"{base}/reports")
    return read_parquet(spark, load.quarantine_path)


def file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered file: header text, verdict and data line count."""
    return qual.file_header_check(*_files(spark, tables_dir))


# ---------------------------------------------------------------- export

EXTRACT_AFTER = "2024-03-01 00:00:00"
EXTRACT_BEFORE = "2024-03-08 00:00:00"


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows stamped strictly inside the extract window, oldest first; the next mark is saved."""
    base = work_dir(spark, "incremental_extract")
    return marks.extract_window(spark, _bronze(spark, tables_dir), EXTRACT_AFTER, EXTRACT_BEFORE,
                                f"{base}/rows", f"{base}/state")


def _written_gold(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = f"{work_dir(spark, name)}/gold"
    layers.run_gold(spark, _silver(spark, tables_dir), path)
    return read_parquet(spark, path)


def snapshot_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two polls of the stored gold table, each a full copy tagged with its snapshot id."""
    return exp.snapshot_polls(_written_gold(spark, tables_dir, "snapshot_extract"), [1, 2])


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze row as a schemaless JSON record value."""
    return jc.json_encode(_bronze(spark, tables_dir))


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows as records on the topic of their class."""
    return exp.topic_publish(_bronze(spark, tables_dir))


def bronze_incremental_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records for the bronze rows of the extract window, published oldest first; the mark is then saved."""
    base = work_dir(spark, "bronze_incremental_export")
    return marks.publish_window(spark, _bronze(spark, tables_dir), EXTRACT_AFTER, EXTRACT_BEFORE,
                                f"{base}/topics", f"{base}/state")


def gold_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two polls of the written gold table published to the gold topics."""
    return exp.gold_snapshot_export(_written_gold(spark, tables_dir, "gold_snapshot_export"), [1, 2])


def resumable_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a strict time-mark export sends when bronze is polled after every load; a restart sends none again."""
    base = work_dir(spark, "resumable_extract")
    for _ in range(2):
        sent = marks.export_loads(spark, _bronze(spark, tables_dir), f"{base}/rows", f"{base}/state")
    return sent


def extract_mark_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark saved after the poll of each load, and how many rows that poll sent."""
    base = work_dir(spark, "extract_mark_log")
    marks.export_loads(spark, _bronze(spark, tables_dir), f"{base}/rows", f"{base}/state")
    return marks.poll_report(spark, f"{base}/rows", f"{base}/state")


def export_gap_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze rows that the time-mark export missed, sent after it; a repeated run sends none again."""
    base = work_dir(spark, "export_gap_backfill")
    bronze = _bronze(spark, tables_dir)
    marks.export_loads(spark, bronze, f"{base}/rows", f"{base}/state")
    for _ in range(2):
        sent = marks.export_gaps(spark, bronze, f"{base}/state", f"{base}/gaps")
    return sent


def extract_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, the rows a strict time-mark export never sends."""
    return exp.extract_loss_audit(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- topics and lake

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def topic_record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per (topic, partition, offset)."""
    return tp.topic_record_dedup(_records(spark, tables_dir))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of the bronze records."""
    return tp.json_decode(_records(spark, tables_dir))


def sink_schema_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze PRE records checked against the declared schema; the rejected ones are stored apart."""
    return sinks.store_checked_records(spark, _records(spark, tables_dir), f"{work_dir(spark, 'sink_schema_compat')}/checked")


def topic_schema_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types the record values carry, per topic."""
    return tp.topic_schema_infer(_records(spark, tables_dir))


def gold_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive gold snapshots."""
    return tp.gold_change_feed(_records(spark, tables_dir))


def gold_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current gold table rebuilt from the gold topics."""
    return tp.gold_latest_snapshot(_records(spark, tables_dir))


def sink_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each sink copies after restarting from its committed position; its new position is committed."""
    base = work_dir(spark, "sink_resume")
    return sinks.resume_sinks(spark, _records(spark, tables_dir), read_table(spark, tables_dir, "offset_commits"),
                              f"{base}/copied", f"{base}/state")


def sink_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, end offset and backlog per sink partition."""
    return tp.sink_lag(_records(spark, tables_dir), read_table(spark, tables_dir, "offset_commits"))


def sink_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sink run to the end of its topic in two runs, the first of which stops halfway."""
    base = work_dir(spark, "sink_catch_up")
    records, commits = _records(spark, tables_dir), read_table(spark, tables_dir, "offset_commits")
    for share in (0.5, 1.0):
        report = sinks.catch_up(spark, records, commits, f"{base}/lake", f"{base}/state", share)
    return report


def lake_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after bronze, silver and gold were rebuilt from the exported bronze records."""
    base = work_dir(spark, "lake_restore")
    return restore_tables(spark, _records(spark, tables_dir), f"{base}/bronze", f"{base}/silver", f"{base}/gold")


def lake_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows against exported bronze records per class and day."""
    return tp.lake_reconcile(_bronze(spark, tables_dir), _records(spark, tables_dir))


def _lake_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = tp.topic_record_dedup(_records(spark, tables_dir))
    return recs.where(F.col("value").isNotNull())


def json_lake_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values written as JSON lines, one directory per topic, read back."""
    root = f"{work_dir(spark, 'json_lake_sink')}/lake"
    lake.write_json_lake(_lake_records(spark, tables_dir), root)
    return lake.read_json_lake(spark, root)


def file_rollover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values written as JSON lines, at most two records per file, read back."""
    root = f"{work_dir(spark, 'file_rollover')}/lake"
    lake.write_json_lake(_lake_records(spark, tables_dir), root, max_records_per_file=2)
    return lake.read_json_lake(spark, root)


def partitioned_lake_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold written as JSON by date and class directories, read back."""
    root = f"{work_dir(spark, 'partitioned_lake_sink')}/gold_lake"
    lake.write_partitioned_lake(_gold(spark, tables_dir), root)
    return lake.read_partitioned_lake(spark, root, S.GOLD_SCHEMA)


# ---------------------------------------------------------------- audits

def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing delays of quote files per run day."""
    return aud.late_row_audit(read_table(spark, tables_dir, "quote_files"))


def stamp_overflow_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose simulated stamps pass midnight or the run time."""
    return aud.stamp_overflow_audit(_sequence_stamps(spark, tables_dir))


# ---------------------------------------------------------------- streams

def topic_subscribe(spark: SparkSession, tables_dir: str, topic: str = "quotes.bronze.pre") -> DataFrame:
    """One topic consumed as a checkpointed stream; a restart with no new input adds nothing."""
    base = work_dir(spark, "topic_subscribe")
    source = table_path(tables_dir, "topic_records")
    for _ in range(2):
        st.run_subscription(spark, source, topic, f"{base}/out", f"{base}/checkpoint")
    return read_parquet(spark, f"{base}/out", S.TOPIC_RECORD_SCHEMA)


def topic_lake_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four topics streamed into the JSON lake (at most two records per file), read back."""
    base = work_dir(spark, "topic_lake_sink")
    source = table_path(tables_dir, "topic_records")
    topics = list(S.BRONZE_TOPIC_BY_CLASS.values()) + list(S.GOLD_TOPIC_BY_CLASS.values())
    for _ in range(2):
        st.run_topic_lake_sink(spark, source, topics, f"{base}/lake", f"{base}/rejects", f"{base}/checkpoint")
    return st.read_lake_topics(spark, f"{base}/lake")


def streaming_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines ingested into bronze as a stream, file by file; a restart adds nothing."""
    base = work_dir(spark, "streaming_bronze_ingest")
    files, source = table_path(tables_dir, "quote_files"), table_path(tables_dir, "quote_lines")
    for _ in range(2):
        si.run_streaming_bronze_ingest(spark, source, files, f"{base}/bronze", f"{base}/state")
    return si.read_bronze_loads(spark, f"{base}/bronze").select(*S.BRONZE_COLUMNS)


def streaming_gold_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold kept current from bronze read as a stream; a restart changes nothing."""
    base = work_dir(spark, "streaming_gold_daily")
    source = table_path(tables_dir, "bronze_quotes")
    for _ in range(2):
        sg.run_streaming_gold(spark, source, f"{base}/gold", f"{base}/state")
    return layers.read_gold(spark, f"{base}/gold")


def quote_repeat_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed files repeat each quote series, and whether its values ever change."""
    files, lines = _files(spark, tables_dir)
    return aud.quote_repeat_audit(layers.wanted_rows(files, lines))


def class_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze class spellings with their rows and the class each denotes."""
    return aud.class_variant_audit(_bronze(spark, tables_dir), S.WANTED_CLASSES)


def lake_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lake export poll from an empty mark: every stamped bronze row and one gold snapshot, as JSON lines."""
    base = work_dir(spark, "lake_export")
    gold = _written_gold(spark, tables_dir, "lake_export_gold")
    return export_poll(spark, _bronze(spark, tables_dir), gold, f"{base}/lake", f"{base}/state", 1)


def gold_export_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest exported gold snapshot per day and class against gold recomputed from bronze."""
    return tp.gold_export_reconcile(_records(spark, tables_dir), _gold(spark, tables_dir))
