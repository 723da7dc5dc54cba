"""Market-quote statistics over the exchange's daily ``quotes`` export.

Rows identical in all 26 columns are one quote. Statistics that only take a
maximum, test existence or count distinct values skip the de-duplication,
which cannot change them; counts and averages de-duplicate after their own
row filter. The ticker is ``negotiation_code`` exactly as stored, so a
space-padded code is a different ticker. ``year`` is the leading four digits
of the yyyyMMdd trading date, which for every real date is its calendar year.

Ticker activity is heavily skewed. Grouped statistics rely on partial
(map-side) aggregation, so a hot ticker never lands whole on one task, and
the top-ticker filters are broadcast semi joins of at most k keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions.dates import date_from_yyyymmdd, iso_weekday
from sextant.operators.relational import distinct_rows, keep_top_keys, top_k, top_k_per_group
from sextant.session import run_folder, shared_dir
from sextant.sources.tables import load_table
from sextant.sources.versions import refresh_table

DEFAULT_CURRENCY = "CZ$"
NO_DUE_DATE = 99991231

_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM quotes)"
_MOST_QUOTED = f"{_DISTINCT}, top AS (SELECT negotiation_code AS code FROM d GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_DATE = "TRY_CAST(try_strptime(CAST(trading_date AS VARCHAR), '%Y%m%d') AS DATE)"
_YEAR = "CAST(trading_date // 10000 AS INTEGER)"


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "quotes")


def _ticker() -> Column:
    return F.col("negotiation_code")


def _date() -> Column:
    return date_from_yyyymmdd(F.col("trading_date"))


def _year() -> Column:
    return (F.col("trading_date") / 10000).cast("int")


# ---------------------------------------------------------------- loading

def load_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed quote table and the quarantine of impossible rows, as ``(quotes, quarantine)``.

    A distinct row is quarantined when its trading date is not a real date or
    its maximum price is below its minimum; the quarantine keeps the raw row.
    """
    d = distinct_rows(raw)
    bad = _date().isNull() | F.coalesce(F.col("max_price") < F.col("min_price"), F.lit(False))
    due = F.when(F.col("due_date") != NO_DUE_DATE, date_from_yyyymmdd(F.col("due_date")))
    typed = d.filter(~bad).select(
        _date().alias("trade_date"), "bdi_code", F.rtrim(_ticker()).alias("ticker"), "market_type",
        "trade_name", "specification", "currency",
        F.col("open_price").alias("open"), F.col("max_price").alias("high"), F.col("min_price").alias("low"),
        "mean_price", F.col("last_price").alias("close"),
        F.col("trade_count").alias("trades"), F.col("traded_shares").alias("traded_stocks"),
        F.col("traded_volume").alias("volume"), due.alias("due_date"),
    )
    quarantine = d.filter(bad).select(
        F.when(_date().isNull(), "impossible trading date").otherwise("max_price below min_price").alias("reason"),
        *raw.columns,
    )
    return typed, quarantine


def write_quotes(raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the typed quote table and its quarantine; return the written quote table.

    ``raw`` may come from the stored table or from a text export (``sources.tables``).
    """
    typed, quarantine = load_quotes(raw)
    folder = run_folder(raw.sparkSession, "quotes_load", out_dir)
    typed.write.mode("errorifexists").parquet(f"{folder}/quotes")
    quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return raw.sparkSession.read.parquet(f"{folder}/quotes")


def quotes_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the stored quotes."""
    return write_quotes(quotes(spark, data_dir), out_dir)


QUOTES_LOAD_SQL = f"""{_DISTINCT}
SELECT {_DATE} AS trade_date, bdi_code, rtrim(negotiation_code, ' ') AS ticker, market_type, trade_name,
       specification, currency, open_price AS open, max_price AS high, min_price AS low, mean_price,
       last_price AS close, trade_count AS trades, traded_shares AS traded_stocks, traded_volume AS volume,
       CASE WHEN due_date <> 99991231 THEN TRY_CAST(try_strptime(lpad(CAST(due_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END
         AS due_date
FROM d WHERE {_DATE} IS NOT NULL AND NOT coalesce(max_price < min_price, FALSE)
"""


# ---------------------------------------------------------------- one ticker

def ticker_rows(raw: DataFrame, ticker: str | None = None) -> DataFrame:
    """The distinct rows of one ticker, by default the one with the most of them (the smaller code on ties)."""
    if ticker is None:
        return keep_top_keys(distinct_rows(raw), "negotiation_code", 1)
    return distinct_rows(raw.filter(_ticker() == ticker))


def ticker_trading_days(raw: DataFrame, ticker: str | None = None) -> DataFrame:
    """Distinct quote rows and distinct trading days of one ticker (0 and 0 when absent)."""
    found = ticker_rows(raw, ticker).agg(F.max(_ticker()).alias("ticker"), F.count(F.lit(1)).alias("quote_rows"),
                                         F.count_distinct(_date()).alias("trading_days"))
    return found if ticker is None else found.withColumn("ticker", F.lit(ticker))


def ticker_trading_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_trading_days(quotes(spark, data_dir))


TICKER_TRADING_DAYS_SQL = f"""{_MOST_QUOTED}
SELECT max(negotiation_code) AS ticker, count(*) AS quote_rows, count(DISTINCT {_DATE}) AS trading_days
FROM d WHERE negotiation_code = (SELECT code FROM top)
"""


def ticker_all_time_high(raw: DataFrame, ticker: str | None = None) -> DataFrame:
    """Highest max_price of one ticker (NULL when it has none)."""
    found = ticker_rows(raw, ticker).agg(F.max(_ticker()).alias("ticker"), F.max("max_price").alias("max_high"))
    return found if ticker is None else found.withColumn("ticker", F.lit(ticker))


def ticker_all_time_high_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_all_time_high(quotes(spark, data_dir))


TICKER_ALL_TIME_HIGH_SQL = f"""{_MOST_QUOTED}
SELECT max(negotiation_code) AS ticker, max(max_price) AS max_high
FROM d WHERE negotiation_code = (SELECT code FROM top)
"""


def quote_lookup(raw: DataFrame, ticker: str | None = None, date: int | None = None) -> DataFrame:
    """The distinct quote rows of one ticker on one yyyyMMdd day, by default its first."""
    kept = ticker_rows(raw, ticker)
    if date is None:  # one row, so it is small
        first = kept.agg(F.min("trading_date").alias("trading_date"))
        kept = kept.join(F.broadcast(first), on="trading_date", how="left_semi")
    else:
        kept = kept.filter(F.col("trading_date") == date)
    return kept.select(
        _ticker().alias("ticker"), _date().alias("trade_date"), "market_type", "bdi_code", "currency",
        F.col("open_price").alias("open"), F.col("max_price").alias("high"), F.col("min_price").alias("low"),
        "mean_price", F.col("last_price").alias("close"))


def quote_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_lookup(quotes(spark, data_dir))


QUOTE_LOOKUP_SQL = f"""{_MOST_QUOTED}
SELECT negotiation_code AS ticker, {_DATE} AS trade_date, market_type, bdi_code, currency, open_price AS open,
       max_price AS high, min_price AS low, mean_price, last_price AS close
FROM d WHERE negotiation_code = (SELECT code FROM top)
  AND trading_date = (SELECT min(trading_date) FROM d WHERE negotiation_code = (SELECT code FROM top))
"""


def yearly_price_profile(raw: DataFrame, ticker: str | None = None) -> DataFrame:
    """Yearly unweighted averages of one ticker's mean, minimum and maximum prices."""
    return (ticker_rows(raw, ticker).groupBy(_year().alias("year"))
            .agg(F.avg("mean_price").alias("avg_mean_price"), F.avg("min_price").alias("avg_min_price"),
                 F.avg("max_price").alias("avg_max_price"))
            .orderBy("year"))


def yearly_mean_price(raw: DataFrame, ticker: str | None = None) -> DataFrame:
    """Yearly unweighted average of one ticker's mean price."""
    return (ticker_rows(raw, ticker).groupBy(_year().alias("year"))
            .agg(F.avg("mean_price").alias("avg_mean_price")).orderBy("year"))


def yearly_price_stddev(raw: DataFrame, ticker: str | None = None) -> DataFrame:
    """Yearly sample standard deviation of one ticker's mean price."""
    return (ticker_rows(raw, ticker).groupBy(_year().alias("year"))
            .agg(F.stddev_samp("mean_price").alias("stddev_mean_price")).orderBy("year"))


def yearly_price_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_price_profile(quotes(spark, data_dir))


def yearly_mean_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_mean_price(quotes(spark, data_dir))


def yearly_price_stddev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_price_stddev(quotes(spark, data_dir))


_ONE = f"{_MOST_QUOTED} SELECT {_YEAR} AS year, {{aggs}} FROM d WHERE negotiation_code = (SELECT code FROM top) GROUP BY 1"
YEARLY_PRICE_PROFILE_SQL = _ONE.format(
    aggs="avg(mean_price) AS avg_mean_price, avg(min_price) AS avg_min_price, avg(max_price) AS avg_max_price")
YEARLY_MEAN_PRICE_SQL = _ONE.format(aggs="avg(mean_price) AS avg_mean_price")
YEARLY_PRICE_STDDEV_SQL = _ONE.format(aggs="stddev_samp(mean_price) AS stddev_mean_price")


# ---------------------------------------------------------------- all tickers

def all_time_highs(raw: DataFrame) -> DataFrame:
    """Highest max_price per ticker, largest first (repeats cannot change a maximum)."""
    return (raw.groupBy(_ticker().alias("ticker")).agg(F.max("max_price").alias("max_high"))
            .orderBy(F.col("max_high").desc_nulls_last(), "ticker"))


def all_time_highs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_time_highs(quotes(spark, data_dir))


ALL_TIME_HIGHS_SQL = """
SELECT negotiation_code AS ticker, max(max_price) AS max_high FROM quotes GROUP BY 1
"""


def ticker_yearly_profile(raw: DataFrame) -> DataFrame:
    """Per (ticker, year): rows, average mean/min/max prices and the mean price's sample deviation."""
    return (distinct_rows(raw).groupBy(_ticker().alias("ticker"), _year().alias("year"))
            .agg(F.count(F.lit(1)).alias("quote_rows"), F.avg("mean_price").alias("avg_mean_price"),
                 F.avg("min_price").alias("avg_min_price"), F.avg("max_price").alias("avg_max_price"),
                 F.stddev_samp("mean_price").alias("stddev_mean_price")))


def ticker_yearly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_yearly_profile(quotes(spark, data_dir))


TICKER_YEARLY_PROFILE_SQL = f"""{_DISTINCT}
SELECT negotiation_code AS ticker, {_YEAR} AS year, count(*) AS quote_rows, avg(mean_price) AS avg_mean_price,
       avg(min_price) AS avg_min_price, avg(max_price) AS avg_max_price, stddev_samp(mean_price) AS stddev_mean_price
FROM d GROUP BY 1, 2
"""


def _top_tickers(raw: DataFrame, k: int) -> DataFrame:
    return keep_top_keys(distinct_rows(raw), "negotiation_code", k)


def top_tickers_yearly_mean(raw: DataFrame, k: int = 10) -> DataFrame:
    """Yearly average mean price of the k tickers with the most distinct rows."""
    return (_top_tickers(raw, k).groupBy(_ticker().alias("ticker"), _year().alias("year"))
            .agg(F.avg("mean_price").alias("avg_mean_price")).orderBy("ticker", "year"))


def top_tickers_yearly_stddev(raw: DataFrame, k: int = 10) -> DataFrame:
    """Yearly sample deviation of the mean price of the k most quoted tickers."""
    return (_top_tickers(raw, k).groupBy(_ticker().alias("ticker"), _year().alias("year"))
            .agg(F.stddev_samp("mean_price").alias("stddev_mean_price")).orderBy("ticker", "year"))


def top_tickers_yearly_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tickers_yearly_mean(quotes(spark, data_dir))


def top_tickers_yearly_stddev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tickers_yearly_stddev(quotes(spark, data_dir))


_TOP = f"""{_DISTINCT},
t AS (SELECT negotiation_code FROM d GROUP BY 1 ORDER BY count(*) DESC, negotiation_code ASC NULLS FIRST LIMIT 10)
SELECT negotiation_code AS ticker, {_YEAR} AS year, {{agg}} FROM d
WHERE EXISTS (SELECT 1 FROM t WHERE t.negotiation_code IS NOT DISTINCT FROM d.negotiation_code) GROUP BY 1, 2
"""
TOP_TICKERS_YEARLY_MEAN_SQL = _TOP.format(agg="avg(mean_price) AS avg_mean_price")
TOP_TICKERS_YEARLY_STDDEV_SQL = _TOP.format(agg="stddev_samp(mean_price) AS stddev_mean_price")


def currency_leaders_yearly_mean(raw: DataFrame, k: int = 1) -> DataFrame:
    """Per currency, the yearly average mean price of its k most quoted tickers in that currency."""
    d = distinct_rows(raw)
    counts = d.groupBy("currency", "negotiation_code").agg(F.count(F.lit(1)).alias("_n"))
    leaders = top_k_per_group(counts, ["currency"], [F.col("_n").desc(), _ticker().asc_nulls_first()], k) \
        .select("currency", "negotiation_code")
    return (d.join(leaders, on=["currency", "negotiation_code"], how="left_semi")
            .groupBy("currency", _ticker().alias("ticker"), _year().alias("year"))
            .agg(F.avg("mean_price").alias("avg_mean_price"))
            .orderBy("currency", "ticker", "year"))


def currency_leaders_yearly_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return currency_leaders_yearly_mean(quotes(spark, data_dir))


CURRENCY_LEADERS_YEARLY_MEAN_SQL = f"""{_DISTINCT},
c AS (SELECT currency, negotiation_code, count(*) AS n FROM d GROUP BY 1, 2),
l AS (SELECT currency, negotiation_code FROM c
      QUALIFY row_number() OVER (PARTITION BY currency ORDER BY n DESC, negotiation_code ASC NULLS FIRST) <= 1)
SELECT d.currency, d.negotiation_code AS ticker, {_YEAR} AS year, avg(mean_price) AS avg_mean_price
FROM d JOIN l ON d.currency = l.currency AND d.negotiation_code = l.negotiation_code GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- days and currencies

def busiest_trading_day(raw: DataFrame) -> DataFrame:
    """The date with the most distinct tickers; ties to more rows, then the earlier date."""
    day = _date()
    per_day = (distinct_rows(raw.filter(day.isNotNull())).groupBy(day.alias("trade_date"))
               .agg(F.count_distinct(_ticker()).alias("n_tickers"), F.count(F.lit(1)).alias("quote_rows")))
    return top_k(per_day, 1, [F.col("n_tickers").desc(), F.col("quote_rows").desc(), F.col("trade_date").asc()])


def busiest_trading_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_trading_day(quotes(spark, data_dir))


BUSIEST_TRADING_DAY_SQL = f"""{_DISTINCT}
SELECT {_DATE} AS trade_date, count(DISTINCT negotiation_code) AS n_tickers, count(*) AS quote_rows
FROM d WHERE {_DATE} IS NOT NULL GROUP BY 1 ORDER BY n_tickers DESC, quote_rows DESC, trade_date LIMIT 1
"""


def activity_by_weekday(raw: DataFrame) -> DataFrame:
    """Quote rows and distinct tickers per ISO weekday (Monday = 1), busiest first."""
    day = _date()
    return (distinct_rows(raw.filter(day.isNotNull())).groupBy(iso_weekday(day).alias("iso_weekday"))
            .agg(F.count(F.lit(1)).alias("quote_rows"), F.count_distinct(_ticker()).alias("n_tickers"))
            .orderBy(F.col("quote_rows").desc(), "iso_weekday"))


def activity_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_weekday(quotes(spark, data_dir))


ACTIVITY_BY_WEEKDAY_SQL = f"""{_DISTINCT}
SELECT CAST(isodow({_DATE}) AS INTEGER) AS iso_weekday, count(*) AS quote_rows,
       count(DISTINCT negotiation_code) AS n_tickers
FROM d WHERE {_DATE} IS NOT NULL GROUP BY 1
"""


def _largest_move(raw: DataFrame, k: int, price: str, sign: int, out_price: str, out_name: str) -> DataFrame:
    move = (F.col("max_price") - F.col("open_price")) if sign > 0 else (F.col("open_price") - F.col(price))
    rows = raw.filter(F.col("open_price").isNotNull() & F.col(price).isNotNull())
    # With k = 1 the best row is the same whether or not repeats are collapsed.
    if k > 1:
        rows = distinct_rows(rows)
    rows = rows.select(_ticker().alias("ticker"), _date().alias("trade_date"), "market_type",
                       F.col("open_price").alias("open"), F.col(price).alias(out_price), move.alias(out_name))
    return top_k(rows, k, [F.col(out_name).desc(), F.col("ticker").asc_nulls_first(),
                           F.col("trade_date").asc_nulls_first(), F.col("market_type").asc_nulls_first()])


def largest_intraday_gain(raw: DataFrame, k: int = 1) -> DataFrame:
    """The k rows with the largest rise from opening price to the day's maximum."""
    return _largest_move(raw, k, "max_price", 1, "high", "gain")


def largest_intraday_loss(raw: DataFrame, k: int = 1) -> DataFrame:
    """The k rows with the largest fall from opening price to last trade price."""
    return _largest_move(raw, k, "last_price", -1, "close", "loss")


def largest_intraday_gain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_intraday_gain(quotes(spark, data_dir))


def largest_intraday_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_intraday_loss(quotes(spark, data_dir))


LARGEST_INTRADAY_GAIN_SQL = f"""{_DISTINCT}
SELECT negotiation_code AS ticker, {_DATE} AS trade_date, market_type, open_price AS open, max_price AS high,
       max_price - open_price AS gain
FROM d WHERE open_price IS NOT NULL AND max_price IS NOT NULL
ORDER BY gain DESC, ticker ASC NULLS FIRST, trade_date ASC NULLS FIRST, market_type ASC NULLS FIRST LIMIT 1
"""
LARGEST_INTRADAY_LOSS_SQL = f"""{_DISTINCT}
SELECT negotiation_code AS ticker, {_DATE} AS trade_date, market_type, open_price AS open, last_price AS close,
       open_price - last_price AS loss
FROM d WHERE open_price IS NOT NULL AND last_price IS NOT NULL
ORDER BY loss DESC, ticker ASC NULLS FIRST, trade_date ASC NULLS FIRST, market_type ASC NULLS FIRST LIMIT 1
"""


def top_currency(raw: DataFrame) -> DataFrame:
    """The currency with the most distinct rows; the count decides, ties to the smaller name."""
    counts = distinct_rows(raw).groupBy("currency").agg(F.count(F.lit(1)).alias("quote_rows"))
    return top_k(counts, 1, [F.col("quote_rows").desc(), F.col("currency").asc_nulls_first()])


def top_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_currency(quotes(spark, data_dir))


TOP_CURRENCY_SQL = f"""{_DISTINCT}
SELECT currency, count(*) AS quote_rows FROM d GROUP BY 1 ORDER BY quote_rows DESC, currency LIMIT 1
"""


def top_ticker_in_currency(raw: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """The ticker with the most distinct rows in one currency; no row when it is absent."""
    counts = (distinct_rows(raw.filter(F.col("currency") == currency))
              .groupBy(_ticker().alias("ticker")).agg(F.count(F.lit(1)).alias("quote_rows")))
    return top_k(counts, 1, [F.col("quote_rows").desc(), F.col("ticker").asc_nulls_first()])


def top_ticker_in_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ticker_in_currency(quotes(spark, data_dir))


TOP_TICKER_IN_CURRENCY_SQL = f"""{_DISTINCT}
SELECT negotiation_code AS ticker, count(*) AS quote_rows FROM d WHERE currency = 'CZ$'
GROUP BY 1 ORDER BY quote_rows DESC, ticker ASC NULLS FIRST LIMIT 1
"""


def priciest_tickers_in_currency(raw: DataFrame, currency: str = DEFAULT_CURRENCY, k: int = 5,
                                 agg: str = "max") -> DataFrame:
    """The k tickers of one currency with the highest mean price, by ``max`` or ``avg``."""
    rows = raw.filter((F.col("currency") == currency) & F.col("mean_price").isNotNull())
    if agg == "max":
        price = F.max("mean_price")
    elif agg == "avg":
        rows, price = distinct_rows(rows), F.avg("mean_price")
    else:
        raise ValueError(f"agg must be 'max' or 'avg', not {agg!r}")
    prices = rows.groupBy(_ticker().alias("ticker")).agg(price.alias("price"))
    return top_k(prices, k, [F.col("price").desc(), F.col("ticker").asc_nulls_first()])


def priciest_tickers_in_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return priciest_tickers_in_currency(quotes(spark, data_dir))


PRICIEST_TICKERS_IN_CURRENCY_SQL = """
SELECT negotiation_code AS ticker, max(mean_price) AS price FROM quotes
WHERE currency = 'CZ$' AND mean_price IS NOT NULL
GROUP BY 1 ORDER BY price DESC, ticker ASC NULLS FIRST LIMIT 5
"""


# ---------------------------------------------------------------- years

def latest_year_quotes(raw: DataFrame, k: int = 5) -> DataFrame:
    """Trade dates and years of the k most recent distinct rows.

    The k latest distinct rows lie on the k latest distinct dates, so only the
    rows of those dates (a broadcast list of at most k) are de-duplicated.
    """
    dates = top_k(raw.select("trading_date").distinct(), k, [F.col("trading_date").desc()])
    rows = distinct_rows(raw.join(F.broadcast(dates), on="trading_date", how="left_semi"))
    latest = top_k(rows.select("trading_date"), k, [F.col("trading_date").desc()])
    return latest.select(_date().alias("trade_date"), _year().alias("year"))


def latest_year_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_year_quotes(quotes(spark, data_dir))


LATEST_YEAR_QUOTES_SQL = f"""{_DISTINCT}
SELECT {_DATE} AS trade_date, {_YEAR} AS year FROM d ORDER BY trading_date DESC LIMIT 5
"""


def yearly_summary(raw: DataFrame, value: str = "mean_price") -> DataFrame:
    """Per year: non-null values, their maximum and sample standard deviation."""
    return (distinct_rows(raw).groupBy(_year().alias("year"))
            .agg(F.count(value).alias("n_values"), F.max(value).cast("double").alias("max_value"),
                 F.stddev_samp(value).alias("stddev_value"))
            .orderBy("year"))


def yearly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_summary(quotes(spark, data_dir))


YEARLY_SUMMARY_SQL = f"""{_DISTINCT}
SELECT {_YEAR} AS year, count(mean_price) AS n_values, max(mean_price) AS max_value,
       stddev_samp(mean_price) AS stddev_value
FROM d GROUP BY 1
"""


def quotes_per_year(raw: DataFrame) -> DataFrame:
    """Distinct quote rows per year, in year order."""
    return distinct_rows(raw).groupBy(_year().alias("year")).agg(F.count(F.lit(1)).alias("quote_rows")).orderBy("year")


def quotes_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes_per_year(quotes(spark, data_dir))


QUOTES_PER_YEAR_SQL = f"""{_DISTINCT}
SELECT {_YEAR} AS year, count(*) AS quote_rows FROM d GROUP BY 1
"""


MONTHLY_VOLUME_SELECT = """
SELECT negotiation_code AS ticker, CAST(floor(trading_date / 100) AS INT) AS month, sum(traded_volume) AS volume
FROM (SELECT DISTINCT * FROM quotes) AS q GROUP BY ALL
"""


def refresh_table_job(spark: SparkSession, data_dir: str, name: str = "monthly_volume",
                      select_sql: str = MONTHLY_VOLUME_SELECT, out_dir: str | None = None) -> DataFrame:
    """Rebuild a derived table from SELECT text over the stored quotes, by default monthly volume per ticker.

    Versions of ``name`` are kept in one folder under ``out_dir`` or the shared
    folder; readers take the newest complete one.
    """
    spark.read.parquet(f"{data_dir}/quotes.parquet").createOrReplaceTempView("quotes")
    return refresh_table(spark, name, select_sql, f"{(out_dir or shared_dir(spark)).rstrip('/')}/tables/{name}")


REFRESH_TABLE_SQL = MONTHLY_VOLUME_SELECT
