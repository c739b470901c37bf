"""Column names, layer schemas and the fixed vocabularies of the quote data."""

from __future__ import annotations

from pyspark.sql import types as T

# The header line every landed quote file must start with, character for character.
EXPECTED_HEADER = (
    "Tipo Titulo;Data Vencimento;Data Base;Taxa Compra Manha;Taxa Venda Manha;"
    "PU Compra Manha;PU Venda Manha;PU Base Manha"
)

# Header names of the quote file mapped to the working column names, in file order.
HEADER_TO_NAME = {
    "Tipo Titulo": "bond_name",
    "Data Vencimento": "maturity_date",
    "Data Base": "quote_date",
    "Taxa Compra Manha": "buy_rate",
    "Taxa Venda Manha": "sell_rate",
    "PU Compra Manha": "buy_price",
    "PU Venda Manha": "sell_price",
    "PU Base Manha": "base_price",
}

FIELD_SEPARATOR = ";"
N_FIELDS = 8

FILE_COLUMNS = list(HEADER_TO_NAME.values())
KEY_FIELDS = FILE_COLUMNS[:3]
DATE_FIELDS = ["maturity_date", "quote_date"]
MEASURES = ["buy_rate", "sell_rate", "buy_price", "sell_price", "base_price"]

# Exact bond names that are loaded, and the class label each one gets.
CLASS_BY_NAME = {
    "Tesouro IPCA+": "IPCA",
    "Tesouro Prefixado": "PRE-FIXADOS",
}
WANTED_CLASSES = list(CLASS_BY_NAME.values())

# Topics that bronze and gold rows of each class are published to.
BRONZE_TOPIC_BY_CLASS = {"IPCA": "quotes.bronze.ipca", "PRE-FIXADOS": "quotes.bronze.pre"}
GOLD_TOPIC_BY_CLASS = {"IPCA": "quotes.gold.ipca", "PRE-FIXADOS": "quotes.gold.pre"}

# Bronze columns written by an ingest-basis load (business dates are not kept).
BRONZE_COLUMNS = MEASURES + ["bond_class", "updated_at"]
# Bronze columns of a quote-basis load.
BRONZE_QUOTE_COLUMNS = BRONZE_COLUMNS + DATE_FIELDS
# Columns of the stored bronze table, including the load that wrote each row.
BRONZE_TABLE_COLUMNS = ["load_id"] + BRONZE_QUOTE_COLUMNS

GROUP_KEYS = ["base_date", "bond_class"]
MEAN_COLUMNS = ["avg_" + m for m in MEASURES]
GOLD_COLUMNS = GROUP_KEYS + ["n_records"] + MEAN_COLUMNS + ["avg_spread_pct"]

QUOTE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

QUOTE_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

_MEASURE_FIELDS = [T.StructField(m, T.DoubleType()) for m in MEASURES]

BRONZE_SCHEMA = T.StructType(_MEASURE_FIELDS + [
    T.StructField("bond_class", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

BRONZE_TABLE_SCHEMA = T.StructType(
    [T.StructField("load_id", T.LongType())] + BRONZE_SCHEMA.fields + [
        T.StructField("maturity_date", T.DateType()),
        T.StructField("quote_date", T.DateType()),
    ]
)

GOLD_SCHEMA = T.StructType([
    T.StructField("base_date", T.DateType()),
    T.StructField("bond_class", T.StringType()),
    T.StructField("n_records", T.LongType(), False),
] + [T.StructField(c, T.DoubleType()) for c in MEAN_COLUMNS + ["avg_spread_pct"]])

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

OFFSET_COMMIT_SCHEMA = T.StructType([
    T.StructField("sink_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "quote_files": QUOTE_FILES_SCHEMA,
    "quote_lines": QUOTE_LINES_SCHEMA,
    "bronze_quotes": BRONZE_TABLE_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
}
