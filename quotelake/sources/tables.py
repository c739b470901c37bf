"""Table stores for the layers: Parquet folders by default, JDBC as an alternative.

Bronze is append-only and laid out by ``append_id``: each append job writes
one partition, and rerunning the same append replaces just that partition,
so a retried load never adds its rows twice.  The partition count grows
with the number of append jobs, not with the data; ``load_id`` stays an
ordinary column.  Silver and gold are replaced as a
whole (or, for gold, date by date).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotelake.session import work_dir


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows with no key check; the first append creates the table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_load(df: DataFrame, path: str, load_id: int, append_id: int | None = None) -> None:
    """Append one load to a bronze table laid out by ``append_id``.

    Rows without a ``load_id`` column get ``load_id``.  Dynamic partition
    overwrite touches only this append's partition: the first write appends
    it, a retry of the same append replaces it.
    """
    if "load_id" not in df.columns:
        df = df.withColumn("load_id", F.lit(load_id).cast("long"))
    (
        df.withColumn("append_id", F.lit(load_id if append_id is None else append_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("append_id")
        .parquet(path)
    )


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table's contents and keep its definition.

    The first write defines the table.  Later rows are fitted to its columns,
    in their order and types; a frame that lacks a column, has another one or
    holds another type raises an error before anything is replaced.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        known = spark.read.parquet(path).schema
        if sorted(known.names) != sorted(df.columns):
            raise ValueError(f"{path} has the columns {known.names}, not {df.columns}")
        df = df.to(known)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; the rest stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows of a frame that several jobs read, written once to the shared work folder and removed afterwards.

    Unlike cached rows, they outlive a lost executor, and each job reads only
    the columns it needs.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def partition_files(spark: SparkSession, pattern: str) -> dict[str, frozenset[str]]:
    """The names of the data files in each partition folder that matches a glob pattern.

    A rewrite gives every file a new name, so a folder whose names stay the
    same was left alone.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {
        folder.getPath().toString(): frozenset(f.getPath().getName() for f in fs.listStatus(folder.getPath())
                                               if f.getPath().getName()[0] not in "._")
        for folder in fs.globStatus(path) or []
    }


def replace_partitions(df: DataFrame, path: str, by: str, replaced: Callable[[str], bool]) -> None:
    """Replace every partition whose value ``replaced`` accepts; one that gets no rows is emptied.

    ``df`` may only hold rows of such partitions.
    """
    folders = f"{path}/{by}=*"
    before = partition_files(df.sparkSession, folders)
    overwrite_partitions(df, path, [by])
    after = partition_files(df.sparkSession, folders)
    empty = df.sparkSession.createDataFrame([], df.drop(by).schema)
    for folder, names in before.items():
        if names and after[folder] == names and replaced(folder.rsplit("=", 1)[1]):  # it got no new rows
            empty.write.mode("overwrite").parquet(folder)


LOADED_FILES_SCHEMA = StructType([StructField("file_id", LongType()), StructField("append_id", LongType())])
CLAIM_SCHEMA = "file_id long, before array<string>, append_id long"


def _loaded_log(bronze_path: str, log: str = "files") -> str:
    """The log's folder; the leading underscore hides it from readers of bronze."""
    return f"{bronze_path}/_loaded/{log}"


def _append_files(spark: SparkSession, bronze_path: str, append_id: int) -> frozenset[str]:
    """The data files that one append has in bronze now."""
    return next(iter(partition_files(spark, f"{bronze_path}/append_id={append_id}").values()), frozenset())


def claim_files(files: DataFrame, bronze_path: str, append_id: int) -> DataFrame:
    """Record which files an append is about to bring in, and the data it replaces; returns their recorded ids.

    Should the append end without :func:`log_loaded_files`, the claim tells
    whether its rows had reached bronze.
    """
    path = f"{_loaded_log(bronze_path, 'claims')}/append_id={append_id}"
    before = F.array(*map(F.lit, sorted(_append_files(files.sparkSession, bronze_path, append_id)))).cast("array<string>")
    rows = files.select(F.col("file_id").cast("long")).distinct().withColumn("before", before)
    rows.write.mode("overwrite").parquet(path)
    return files.sparkSession.read.schema("file_id long").parquet(path)


def loaded_files(spark: SparkSession, bronze_path: str, log: str = "files") -> DataFrame:
    """(file_id, append_id) of the files in bronze, those of an append that died before it was logged included."""
    path, claims = _loaded_log(bronze_path, log), _loaded_log(bronze_path, "claims")
    logged = (spark.read.schema(LOADED_FILES_SCHEMA).parquet(path) if table_exists(spark, path)
              else spark.createDataFrame([], LOADED_FILES_SCHEMA))
    if log != "files" or not table_exists(spark, claims):
        return logged
    claimed = spark.read.schema(CLAIM_SCHEMA).parquet(claims)
    pending = claimed.groupBy("append_id").agg(F.first("before").alias("before")).collect()  # one row per dead append
    arrived = [r["append_id"] for r in pending
               if _append_files(spark, bronze_path, r["append_id"]) not in (frozenset(), frozenset(r["before"]))]
    return logged.union(claimed.where(F.col("append_id").isin(arrived)).select("file_id", "append_id"))


def files_not_loaded(spark: SparkSession, files: DataFrame, bronze_path: str, append_id: int, log: str = "files") -> DataFrame:
    """Registered files that no other append brought into bronze; a retried append gets its own files again."""
    others = loaded_files(spark, bronze_path, log).where(F.col("append_id") != append_id)
    return files.join(others.select("file_id"), "file_id", "left_anti").select(files.columns)


def log_loaded_files(files: DataFrame, bronze_path: str, append_id: int, log: str = "files") -> None:
    """Record the files an append brought into bronze, replacing what an earlier attempt recorded and its claim."""
    rows = files.select(F.col("file_id").cast("long")).distinct().withColumn("append_id", F.lit(append_id).cast("long"))
    overwrite_partitions(rows, _loaded_log(bronze_path, log), ["append_id"])
    claim = f"{_loaded_log(bronze_path, 'claims')}/append_id={append_id}"
    if log == "files" and table_exists(files.sparkSession, claim):
        files.sparkSession.createDataFrame([], "file_id long, before array<string>").write.mode("overwrite").parquet(claim)
