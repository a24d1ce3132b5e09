"""Studies of the market that look at nothing known only later: point-in-time panels, event studies, backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.columns import percent_change
from serieslake.operators.observations import published_values
from serieslake.operators.series import month_end_returns

# Series of the point-in-time panel and the columns they give.
KNOWN_LATEST = {"FEDFUNDS": "FED_FUNDS"}
KNOWN_YEARLY_RATE = {"CPIAUCSL": "CPI_US"}
KNOWN_MONTHLY_MEAN = {"DGS10": "US_10Y", "VIXCLS": "VIX"}


def known_at_month_ends(published: DataFrame, months: DataFrame) -> DataFrame:
    """For every month, series and observation date, the value that was the published one at the month's end.

    A value is known from the month of its publication until the month before
    the next one for the same date.  Each publication is therefore repeated for
    the months it lasts, instead of comparing all publications with all months;
    ``months`` (column ``date``) only tells where the last ones end.
    """
    following = F.lead("since").over(Window.partitionBy("series_id", "date").orderBy("since"))
    since = F.trunc("realtime_start", "month")
    # Of several publications in one month only the last is known at its end.
    monthly = published.groupBy("series_id", "date", since.alias("since")).agg(F.max_by("value", "realtime_start").alias("value"))
    last = months.agg(F.max("date")).scalar()
    spans = monthly.withColumn("until", F.least(F.add_months(following, -1), last)).where("since <= until")
    return spans.select("series_id", "date", "value", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month"))


def known_indicators(vintages: DataFrame, months: DataFrame) -> DataFrame:
    """US indicators of each month as they were known at its end, one row per month with anything known."""
    series = (*KNOWN_LATEST, *KNOWN_YEARLY_RATE, *KNOWN_MONTHLY_MEAN)
    published = published_values(vintages.where(F.col("series_id").isin(*series)))
    of_day = F.col("series_id").isin(*KNOWN_MONTHLY_MEAN)

    known = known_at_month_ends(published.where(~of_day), months)
    by_date = Window.partitionBy("series_id", "month").orderBy("date")
    dated = known.withColumn("base", F.lag("value", 12).over(by_date))
    latest = dated.groupBy("month").pivot("series_id", [*KNOWN_LATEST, *KNOWN_YEARLY_RATE]).agg(
        F.max_by(F.struct("date", "value", "base"), "date")
    )

    # A daily value counts in its own month only, so only publications of that month matter.
    timely = published.where(of_day & (F.trunc("realtime_start", "month") <= F.trunc("date", "month")))
    daily = timely.groupBy("series_id", "date").agg(F.max_by("value", "realtime_start").alias("value"))
    means = daily.groupBy(F.trunc("date", "month").alias("month")).pivot("series_id", list(KNOWN_MONTHLY_MEAN)).agg(F.avg("value"))

    rates, cpi = F.col("FEDFUNDS"), F.col("CPIAUCSL")
    return latest.join(means, "month", "full").select(
        "month", F.col("VIXCLS").alias("VIX"), F.col("DGS10").alias("US_10Y"),
        rates["value"].alias("FED_FUNDS"), rates["date"].alias("fed_funds_date"),
        percent_change(cpi["value"], cpi["base"]).alias("CPI_US"), cpi["date"].alias("cpi_date"),
    )


def point_in_time_panel(daily: DataFrame, vintages: DataFrame) -> DataFrame:
    """Month-end closes and returns beside the US indicators as they were known at each month's end.

    The policy rate is the known value of the latest date, CPI its change against
    the 12th known date before it; yield and volatility are means of the month's
    own days.  A later revision changes no earlier month.  The indicator side has
    one row per calendar month, so it is safe to broadcast.
    """
    market = month_end_returns(daily)
    known = known_indicators(vintages, market.select("date"))
    return market.join(F.broadcast(known), F.col("date") == F.col("month"), "left").select(
        "date", "symbol", "adj_close", "market_return", "VIX", "US_10Y", "FED_FUNDS", "fed_funds_date", "CPI_US", "cpi_date"
    )


def market_returns(returns: DataFrame, days: int = 5) -> DataFrame:
    """Mean return of all tickers on each trading day in percent, and its sum over that and the next days.

    A trading day is one on which some ticker has a return.  The sum is NULL where
    fewer than ``days`` trading days are left.
    """
    market = returns.where("ret is not null").groupBy("date").agg((F.avg("ret") * 100).alias("day_return"))
    # One row per trading day, so the whole calendar fits one task.
    ahead = Window.partitionBy(F.lit(0)).orderBy("date").rowsBetween(0, days - 1)
    total = F.when(F.count("day_return").over(ahead) == days, F.sum("day_return").over(ahead))
    return market.withColumn("total_return", total)


def release_reactions(releases: DataFrame, returns: DataFrame) -> DataFrame:
    """How the market moved on the first trading day at or after each release of a series, and over five days.

    ``releases`` is as ``first_releases`` gives it, ``returns`` has daily returns
    (``ticker, date, ret``).  Of several dates first published on one day the
    greatest counts.  Releases after the last trading day are kept without returns.
    """
    before = F.lag("first_value").over(Window.partitionBy("series_id").orderBy("date"))
    events = releases.withColumn("change", F.col("first_value") - before).groupBy("series_id", F.col("first_release").alias("release_date")).agg(
        F.max_by(F.struct("date", "first_value", "change"), "date").alias("newest")
    )
    market = market_returns(returns)
    # Release days are merged into the trading days; each then takes the next trading day in order.
    calendar = events.select(F.col("release_date").alias("day")).distinct().join(market.select(F.col("date").alias("day"), F.col("date").alias("trading_day")), "day", "full")
    following = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    reaction = calendar.select("day", F.first("trading_day", ignorenulls=True).over(following).alias("reaction_date"))
    return (
        events.join(reaction, F.col("release_date") == F.col("day"))
        .join(market.withColumnRenamed("date", "trading_day"), F.col("reaction_date") == F.col("trading_day"), "left")
        .select(
            "series_id", "release_date", F.col("newest.date").alias("date"), F.col("newest.first_value").alias("value"),
            F.col("newest.change").alias("change"), "reaction_date", "day_return", F.col("total_return").alias("five_day_return"),
        )
    )


def momentum_backtest(daily: DataFrame, one_in: int = 5) -> DataFrame:
    """A portfolio of the symbols that rose most over 12 months, rebalanced monthly, against all ranked symbols.

    At each month's end the symbols with a positive close then and 12 calendar
    months before are ranked by the ratio of the two (ties by symbol); the best
    one in ``one_in``, rounded up, is held through the next month.  Returns one row
    per such month in which any symbol traded: ``n_held``, the mean returns of the
    held and of all ranked symbols in percent, and the growth of one unit of money.
    """
    monthly = month_end_returns(daily)
    past = monthly.select("symbol", F.add_months("date", 12).alias("date"), F.col("adj_close").alias("past_close"))
    ranked = monthly.join(past, ["symbol", "date"]).where("adj_close > 0 and past_close > 0")
    best_first = Window.partitionBy("date").orderBy((F.col("adj_close") / F.col("past_close")).desc(), "symbol")
    of_month = Window.partitionBy("date")
    chosen = ranked.select(
        "symbol", F.add_months("date", 1).alias("date"),
        (F.row_number().over(best_first) <= F.ceil(F.count("*").over(of_month) / one_in)).alias("held"),
    )
    traded = monthly.select("date").distinct()
    returns = monthly.select("symbol", "date", "market_return")
    results = (
        chosen.join(traded, "date", "left_semi")
        .join(returns, ["symbol", "date"], "left")
        .groupBy("date")
        .agg(
            F.count_if("held").alias("n_held"),
            F.avg(F.when(F.col("held"), F.col("market_return"))).alias("portfolio_return"),
            F.avg("market_return").alias("benchmark_return"),
        )
    )
    # One row per month from here on.
    so_far = Window.partitionBy(F.lit(0)).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("portfolio_return", F.lit(0)) / 100).over(so_far)
    return results.withColumn("growth", growth)
