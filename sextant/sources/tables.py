"""Readers for the stored input tables, with their declared schemas.

Every job reads its inputs by name from one folder of Parquet files
(``<data_dir>/<name>.parquet``). Schemas are declared, never inferred, so a
scan costs one pass and a drifted file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sextant.session import written

# The 33 text fields of a case notification, in the file's field order.
NOTIFICATION_FIELDS = [
    "id", "data_notificacao", "data_inicio_sintomas", "data_nascimento", "sintomas",
    "profissional_saude", "cbo", "condicoes", "estado_teste", "data_teste", "tipo_teste",
    "resultado_teste", "pais_origem", "sexo", "bairro", "estado", "estado_ibge", "municipio",
    "municipio_ibge", "cep", "origem", "cnes", "estado_notificacao", "estado_notificacao_ibge",
    "municipio_notificacao", "municipio_notificacao_ibge", "numero_notificacao", "excluido",
    "validado", "idade", "data_encerramento", "evolucao_caso", "classificacao_final",
]
NOTIFICATIONS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in NOTIFICATION_FIELDS])

MUNICIPALITIES_SCHEMA = T.StructType([
    T.StructField("municipio_ibge", T.LongType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("estado_ibge", T.IntegerType()),
])

# The 26 columns of the exchange's daily quote export, in export order.
QUOTES_SCHEMA = T.StructType([
    T.StructField("register_type", T.IntegerType()),
    T.StructField("trading_date", T.IntegerType()),
    T.StructField("bdi_code", T.IntegerType()),
    T.StructField("negotiation_code", T.StringType()),
    T.StructField("market_type", T.IntegerType()),
    T.StructField("trade_name", T.StringType()),
    T.StructField("specification", T.StringType()),
    T.StructField("forward_term_days", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("mean_price", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("best_bid_price", T.DoubleType()),
    T.StructField("best_ask_price", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("traded_shares", T.LongType()),
    T.StructField("traded_volume", T.DoubleType()),
    T.StructField("strike_price", T.DoubleType()),
    T.StructField("strike_correction", T.IntegerType()),
    T.StructField("due_date", T.LongType()),
    T.StructField("quote_factor", T.IntegerType()),
    T.StructField("strike_points", T.DoubleType()),
    T.StructField("isin_code", T.StringType()),
    T.StructField("distribution_no", T.IntegerType()),
])

SENSOR_SCHEMA = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in
     ("hora", "minuto", "temp_minima", "temp_maxima", "latitude_media", "longitude_media")]
    + [T.StructField("classe", T.StringType())]
)

PRICE_SHEET_SCHEMA = T.StructType([
    T.StructField("series_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("price_text", T.StringType()),
])

SIGNAL_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

LEXICON_SCHEMA = T.StructType([T.StructField("entry_no", T.LongType()), T.StructField("word", T.StringType())])
PROBES_SCHEMA = T.StructType([T.StructField("probe_id", T.LongType()), T.StructField("probe", T.StringType())])

ENGAGEMENT_PAGES_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

DOCUMENTS_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])

SCHEMAS = {
    "notifications": NOTIFICATIONS_SCHEMA,
    "municipalities": MUNICIPALITIES_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "sensor_train": SENSOR_SCHEMA,
    "sensor_test": SENSOR_SCHEMA,
    "price_sheet": PRICE_SHEET_SCHEMA,
    "signal_readings": SIGNAL_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "probes": PROBES_SCHEMA,
    "engagement_pages": ENGAGEMENT_PAGES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (columns it lacks are pruned)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_positional(spark: SparkSession, path: str, schema: T.StructType = NOTIFICATIONS_SCHEMA,
                    sep: str = ";", header: bool = False) -> DataFrame:
    """Read delimited lines whose fields are addressed by position.

    No quoting is honoured, as in a plain split; a short line gets NULL for its
    missing fields instead of failing the job.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", "").option("escape", "")
            .option("header", header).option("mode", "PERMISSIVE")
            .csv(path))


def read_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = False,
                null: str = "", breaks_in_values: bool = True) -> DataFrame:
    """Read delimited text with values taken by position, exactly as written.

    A value with a separator, quotation mark (doubled) or line break stands in
    quotation marks. ``null`` is the field that stands for null. As values with line breaks
    make records span lines, a file is read by one task; where no value has any,
    ``breaks_in_values=False`` lets large files be split.
    """
    return (spark.read.schema(schema)
            .options(sep=sep, header=header, nullValue=null, escape='"', multiLine=breaks_in_values, lineSep="\n", enforceSchema=True,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
            .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read files that each hold one JSON array of records.

    With a schema a file is read by one task. Without one, each record becomes a
    variant in the column ``record``, whatever its fields; a line may hold any
    number of whole records, and large files are split between lines.
    """
    if schema is not None:
        return spark.read.schema(schema).option("multiLine", True).json(path)
    lines = spark.read.text(path)
    whole = F.regexp_extract("value", r"(?s)\{.*\}", 0)  # without brackets and commas around the records
    parsed = lines.withColumn("_records", F.parse_json(F.concat(F.lit("["), whole, F.lit("]"))))
    return parsed.select(*[name for name in lines.columns if name != "value"],
                         F.explode(F.variant_get("_records", "$", "array<variant>")).alias("record"))


def write_json(df: DataFrame, path: str) -> None:
    """Save records as JSON Lines into a new folder (an existing one is left alone); the result splits on read."""
    df.write.mode("errorifexists").json(path)


def sql_over_views(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def number_lines(lines: DataFrame, name: str = "line") -> DataFrame:
    """Number the rows of text files from 1 in the order of file names and lines.

    ``lines`` comes straight from a file reader. Spark may split files, pack them
    into tasks by size and read them in any order; only rows of one split keep
    theirs. So each row's place in its split is written with it, and the small
    table of split sizes gives every split its first number.
    """
    placed = written(lines.select("*", F.col("_metadata.file_path").alias("_file"),
                                  F.col("_metadata.file_block_start").alias("_start"),
                                  F.monotonically_increasing_id().alias("_id")), "numbered_lines")
    splits = placed.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (placed.join(offsets, on=["_file", "_start"])
            .select(*lines.columns, (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias(name)))


def read_sheet_lines(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a price sheet saved as text: series name, date and price per line, without line numbers.

    Returns the long sheet shape ``(series_name, row_no, date_text, price_text)``
    that ``plans.forecast.load_series`` takes. ``row_no`` is 1 on a series' first
    line and grows with the order of the lines, over all files.
    """
    fields = T.StructType([T.StructField(name, T.StringType()) for name in ("series_name", "date_text", "price_text")])
    lines = number_lines(read_export(spark, path, fields, sep=sep))
    first = lines.groupBy("series_name").agg(F.min("line").alias("_first"))
    return (lines.join(first, on="series_name")
            .select("series_name", (F.col("line") - F.col("_first") + 1).alias("row_no"), "date_text", "price_text"))


def read_sheet_series(spark: SparkSession, path: str, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Read a spreadsheet CSV export holding (date, price) column pairs side by side.

    Returns the long sheet shape ``(series_name, row_no, date_text, price_text)``
    that ``plans.forecast.load_series`` takes: one row per series and line, all
    text as stored. ``row_no`` numbers the data lines from 1, the leftover header
    line of such exports, which ``load_series`` drops.
    """
    lines = number_lines(spark.read.option("header", True).option("inferSchema", False).csv(path), "row_no")
    cells = F.array(*[F.struct(F.lit(name).alias("series_name"), F.col(d).alias("date_text"),
                               F.col(v).alias("price_text")) for name, (d, v) in pairs.items()])
    return lines.select("row_no", F.inline(cells)) \
        .select("series_name", "row_no", "date_text", "price_text")
