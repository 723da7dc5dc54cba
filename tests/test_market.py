"""Single-ticker statistics with a stored ticker, and the laws tying them to the all-ticker profile."""

import pytest
from pyspark.sql import functions as F

from sextant.plans import market


@pytest.fixture(scope="module")
def quotes(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/quotes.parquet")


def _busiest(quotes):
    return quotes.groupBy("negotiation_code").count().orderBy(F.desc("count"), "negotiation_code").first()[0]


def test_profile_restricted_to_one_ticker(quotes):
    ticker = _busiest(quotes)
    profile = {r.year: r for r in market.ticker_yearly_profile(quotes).filter(F.col("ticker") == ticker).collect()}
    one = {r.year: r for r in market.yearly_price_profile(quotes, ticker).collect()}
    dev = {r.year: r.stddev_mean_price for r in market.yearly_price_stddev(quotes, ticker).collect()}
    mean = {r.year: r.avg_mean_price for r in market.yearly_mean_price(quotes, ticker).collect()}
    assert set(profile) == set(one) == set(dev) == set(mean) and profile
    for y, r in profile.items():
        assert r.avg_mean_price == pytest.approx(one[y].avg_mean_price) == pytest.approx(mean[y])
        assert r.avg_min_price == pytest.approx(one[y].avg_min_price)
        assert (r.stddev_mean_price is None and dev[y] is None) or r.stddev_mean_price == pytest.approx(dev[y])


def test_trading_days_and_high_of_a_stored_ticker(quotes):
    ticker = _busiest(quotes)
    days = market.ticker_trading_days(quotes, ticker).first()
    distinct = quotes.filter(F.col("negotiation_code") == ticker).distinct()
    assert days.quote_rows == distinct.count() and 0 < days.trading_days <= days.quote_rows
    high = market.ticker_all_time_high(quotes, ticker).first().max_high
    assert high == distinct.agg(F.max("max_price")).first()[0]
    absent = market.ticker_trading_days(quotes, "NO SUCH").first()
    assert (absent.quote_rows, absent.trading_days) == (0, 0)


def test_quote_lookup_of_a_stored_row(quotes):
    row = quotes.orderBy("trading_date", "negotiation_code").first()
    got = market.quote_lookup(quotes, row.negotiation_code, row.trading_date).collect()
    assert got and all(r.ticker == row.negotiation_code for r in got)


def test_top_k_and_priciest_variants(quotes):
    assert market.largest_intraday_gain(quotes, k=3).count() == 3
    avg = market.priciest_tickers_in_currency(quotes, agg="avg").collect()
    assert len(avg) == 5 and [r.price for r in avg] == sorted((r.price for r in avg), reverse=True)
    with pytest.raises(ValueError):
        market.priciest_tickers_in_currency(quotes, agg="median")


def test_defaults_are_the_most_quoted_ticker_and_its_first_day(spark):
    # Made-up quotes: A and B have three distinct rows each, one of B's twice; C has the padded code of A.
    names = ["trading_date", "negotiation_code", "market_type", "bdi_code", "currency", "open_price", "max_price",
             "min_price", "mean_price", "last_price"]
    rows = [(19990104, "A", 10, 2, "R$", 1.0, 5.0, 1.0, 2.0, 3.0), (19990105, "A", 10, 2, "R$", 1.0, 7.0, 1.0, 4.0, 3.0),
            (20000103, "A", 10, 2, "R$", 1.0, None, 3.0, None, 3.0), (19980105, "B", 10, 2, "R$", 1.0, 9.0, 1.0, 2.0, 3.0),
            (19980105, "B", 10, 2, "R$", 1.0, 9.0, 1.0, 2.0, 3.0), (19980106, "B", 10, 2, "R$", 1.0, 9.0, 1.0, 2.0, 3.0),
            (19980107, "B", 10, 2, "R$", 1.0, 9.0, 1.0, 2.0, 3.0), (19970106, "A  ", 10, 2, "R$", 1.0, 99.0, 1.0, 2.0, 3.0)]
    table = spark.createDataFrame(rows, "trading_date int, negotiation_code string, market_type int, bdi_code int, "
                                        "currency string, " + ", ".join(f"{name} double" for name in names[5:]))
    assert tuple(market.ticker_trading_days(table).first()) == ("A", 3, 3)
    assert tuple(market.ticker_trading_days(table, "B").first()) == ("B", 3, 3)
    assert tuple(market.ticker_all_time_high(table).first()) == ("A", 7.0)
    assert list(map(tuple, market.yearly_price_profile(table).collect())) == [(1999, 3.0, 1.0, 6.0), (2000, None, 3.0, None)]
    assert list(map(tuple, market.yearly_mean_price(table).collect())) == [(1999, 3.0), (2000, None)]
    assert [row.year for row in market.yearly_price_stddev(table).collect()] == [1999, 2000]
    assert market.yearly_price_stddev(table).first().stddev_mean_price == pytest.approx(2 ** 0.5)
    looked_up = market.quote_lookup(table).collect()
    assert [(row.ticker, str(row.trade_date), row.high) for row in looked_up] == [("A", "1999-01-04", 5.0)]
    assert market.quote_lookup(table, "B").count() == market.quote_lookup(table, "B", 19980106).count() == 1
    assert tuple(market.ticker_trading_days(table.where("false")).first()) == (None, 0, 0)
