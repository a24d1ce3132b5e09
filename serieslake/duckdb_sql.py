"""The same results written as DuckDB SQL, for cross-checking the Spark jobs.

Each constant computes one named job's output over the raw tables
registered as views under their own names (``trade_messages``,
``price_bars``, ``series_payloads``, ``cube_payloads``, ``series_catalog``).
They are plain single-machine statements meant for small test data; tests
compare them row by row with the Spark results.
"""

from __future__ import annotations

# Distinct topic records, their decoded payloads and one row per trade.
_TRADES = """
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
           topic, "partition", "offset", timezone('UTC', "timestamp") AS arrival, decode(value) AS txt
    FROM trade_messages
), msg AS (
    SELECT topic, "partition", "offset", arrival,
           json_transform(txt, '{"type":"VARCHAR","data":[{"c":["VARCHAR"],"p":"DOUBLE","s":"VARCHAR","t":"BIGINT","v":"DOUBLE"}]}') AS m
    FROM rec WHERE json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
), tr AS (
    SELECT topic, "partition", "offset", arrival,
           CAST(u.i - 1 AS INTEGER) AS trade_index, u.d.s AS symbol, u.d.p AS price, u.d.v AS volume, u.d.t AS t
    FROM msg, (SELECT unnest(m.data) AS d, generate_subscripts(m.data, 1) AS i) u
    WHERE m.type = 'trade'
), trades AS (
    SELECT *, date_trunc('second', make_timestamp(t * 1000)) AS trade_timestamp FROM tr
)
"""


def _candles(width_us: int, ts: str = "trade_timestamp") -> str:
    return _TRADES + f"""
, b AS (
    SELECT *, make_timestamp((epoch_us({ts}) // {width_us}) * {width_us}) AS ws, {ts} AS ots FROM trades
)
SELECT ws AS trade_timestamp, symbol,
       (min({{'ts': ots, 'p': price}}) FILTER (WHERE price IS NOT NULL)).p AS open,
       max(price) AS high, min(price) AS low,
       (max({{'ts': ots, 'p': price}}) FILTER (WHERE price IS NOT NULL)).p AS close,
       sum(volume) AS volume, count(*) AS trade_count,
       CAST(year(ws) AS INTEGER) AS year, CAST(month(ws) AS INTEGER) AS month, CAST(day(ws) AS INTEGER) AS day,
       CAST(hour(ws) AS INTEGER) AS hour, CAST(minute(ws) AS INTEGER) AS minute
FROM b GROUP BY ws, symbol
"""


FIVE_MINUTE_CANDLES_SQL = _candles(300_000_000)
HOURLY_CANDLES_SQL = _candles(3_600_000_000)
DAILY_CANDLES_SQL = _candles(86_400_000_000)
MILLISECOND_CANDLES_SQL = _TRADES.replace(
    "date_trunc('second', make_timestamp(t * 1000)) AS trade_timestamp", "make_timestamp(t * 1000) AS trade_timestamp"
) + _candles(300_000_000)[len(_TRADES):]

# Candles a two-minute watermark has closed once the whole table is consumed.
CLOSED_FIVE_MINUTE_CANDLES_SQL = f"""
WITH c AS ({FIVE_MINUTE_CANDLES_SQL}),
mx AS ({_TRADES} SELECT max(trade_timestamp) AS m FROM trades)
SELECT c.* FROM c, mx WHERE c.trade_timestamp + INTERVAL 5 MINUTE <= mx.m - INTERVAL 2 MINUTE
"""

# Hourly and daily candles that the closed five-minute candles close in turn.
CANDLE_ROLLUP_SQL = f"""
WITH finer AS ({CLOSED_FIVE_MINUTE_CANDLES_SQL}), windows AS (
    SELECT 'hour' AS granularity, date_trunc('hour', trade_timestamp) AS ws,
           date_trunc('hour', trade_timestamp) + INTERVAL 1 HOUR AS we, * FROM finer
    UNION ALL
    SELECT 'day', date_trunc('day', trade_timestamp), date_trunc('day', trade_timestamp) + INTERVAL 1 DAY, * FROM finer
)
SELECT granularity, ws AS trade_timestamp, symbol,
       arg_min(open, trade_timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, trade_timestamp) AS close,
       sum(volume) AS volume, CAST(sum(trade_count) AS BIGINT) AS trade_count,
       CAST(year(ws) AS INTEGER) AS year, CAST(month(ws) AS INTEGER) AS month, CAST(day(ws) AS INTEGER) AS day,
       CAST(hour(ws) AS INTEGER) AS hour, CAST(minute(ws) AS INTEGER) AS minute
FROM windows WHERE we <= (SELECT max(trade_timestamp) FROM finer) - INTERVAL 2 MINUTE
GROUP BY granularity, ws, symbol
"""

TOP_TRADED_SYMBOLS_SQL = _TRADES + """
, d AS (
    SELECT CAST(trade_timestamp AS DATE) AS day, symbol, sum(volume) AS volume, count(*) AS trade_count
    FROM trades GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY volume DESC NULLS LAST, symbol) AS rank FROM d
)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, volume, trade_count FROM r WHERE rank <= 3
"""

LATE_TRADE_AUDIT_SQL = _TRADES + """
, per_rec AS (
    SELECT topic, "partition", "offset", arrival, max(trade_timestamp) AS rec_max FROM trades GROUP BY ALL
), seen AS (
    SELECT topic, "partition", "offset",
           max(rec_max) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen_max
    FROM per_rec
)
SELECT t."partition", t."offset", t.trade_index, t.symbol, t.trade_timestamp, t.arrival,
       CAST(epoch(s.seen_max) - epoch(t.trade_timestamp) AS BIGINT) AS lateness_seconds
FROM trades t JOIN seen s USING (topic, "partition", "offset")
WHERE epoch(s.seen_max) - epoch(t.trade_timestamp) > 120
"""

QUARANTINE_BAD_MESSAGES_SQL = """
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
           "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value) AS txt
    FROM trade_messages
), r AS (
    SELECT *, CASE
        WHEN txt IS NULL OR NOT json_valid(txt) OR json_type(txt::JSON) <> 'OBJECT' THEN 'invalid_json'
        WHEN json_extract_string(txt, '$.type') IS DISTINCT FROM 'trade' OR json_type(txt::JSON, '$.type') <> 'VARCHAR' THEN 'not_trade'
        WHEN json_type(txt::JSON, '$.data') IS NULL OR json_type(txt::JSON, '$.data') <> 'ARRAY'
             OR json_array_length(txt::JSON, '$.data') = 0 THEN 'empty_data'
    END AS reason FROM rec
)
SELECT "partition", "offset", "timestamp", reason, txt AS value FROM r WHERE reason IS NOT NULL
"""

# Silver bars: latest landing per (ticker, date).
_SILVER_BARS = """
WITH s AS (
    SELECT ticker, CAST(timezone('UTC', "Date") AS DATE) AS date,
           "Adj_Close" AS adj_close, "Close" AS close, "High" AS high, "Low" AS low, "Open" AS open, "Volume" AS volume,
           row_number() OVER (PARTITION BY ticker, CAST(timezone('UTC', "Date") AS DATE)
                              ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM price_bars
), silver AS (
    SELECT ticker, date, adj_close, close, high, low, open, volume,
           CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
    FROM s WHERE rn = 1
)
"""

SILVER_BARS_SQL = _SILVER_BARS + "SELECT * FROM silver"

GOLD_FACT_MARKET_DAILY_SQL = _SILVER_BARS + """
SELECT ticker AS symbol, CAST(date AS TIMESTAMP) AS "Date", adj_close AS "Adj_Close", close AS "Close",
       high AS "High", low AS "Low", open AS "Open", volume AS "Volume", year, month, day
FROM silver
"""

CUMULATIVE_RETURN_SQL = _SILVER_BARS + """
, p AS (SELECT * FROM silver WHERE adj_close IS NOT NULL)
SELECT ticker, date, adj_close,
       (adj_close / NULLIF(first_value(adj_close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1) * 100 AS cum_return
FROM p
"""

DRAWDOWN_FROM_PEAK_SQL = _SILVER_BARS + """
, p AS (
    SELECT ticker, date, adj_close, max(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM silver WHERE adj_close IS NOT NULL
), d AS (
    SELECT *, CASE WHEN peak > 0 THEN (adj_close / peak - 1) * 100 END AS drawdown FROM p
)
SELECT *, min(drawdown) OVER (PARTITION BY ticker ORDER BY date) AS max_drawdown FROM d
"""

ROLLING_VOLATILITY_SQL = _SILVER_BARS + """
, p AS (
    SELECT ticker, date,
           adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
    FROM silver WHERE adj_close IS NOT NULL
)
SELECT ticker, date, ret,
       CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w * sqrt(252) END AS vol20
FROM p WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

BAR_VALIDATION_SQL = _SILVER_BARS + """
, rules AS (
    SELECT ticker, date, 'missing_prices' AS rule FROM silver
        WHERE open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL
    UNION ALL SELECT ticker, date, 'high_below_low' FROM silver WHERE high < low
    UNION ALL SELECT ticker, date, 'open_outside_range' FROM silver WHERE open < low OR open > high
    UNION ALL SELECT ticker, date, 'close_outside_range' FROM silver WHERE close < low OR close > high
    UNION ALL SELECT ticker, date, 'non_positive_price' FROM silver
        WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0
    UNION ALL SELECT ticker, date, 'negative_volume' FROM silver WHERE volume < 0
)
SELECT * FROM rules
"""

BAR_GAP_REPORT_SQL = _SILVER_BARS + """
, span AS (SELECT ticker, min(date) AS f, max(date) AS l FROM silver GROUP BY ticker),
days AS (
    SELECT ticker, CAST(unnest(generate_series(f + 1, l - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM span WHERE l - f > 1
)
SELECT d.ticker, d.missing_date FROM days d
WHERE isodow(d.missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.ticker = d.ticker AND s.date = d.missing_date)
"""

SELECT_BARS_SQL = _SILVER_BARS + """
SELECT 'range' AS mode, ticker, date, adj_close, close, high, low, open, volume FROM silver
    WHERE date >= DATE '2025-01-01' AND date < DATE '2025-02-01'
UNION ALL
SELECT 'latest', ticker, date, adj_close, close, high, low, open, volume FROM silver s
    WHERE date = (SELECT max(date) FROM silver x WHERE x.ticker = s.ticker)
"""

PRICE_HISTORY_SQL = _SILVER_BARS + """
SELECT ticker AS symbol, CAST(date AS TIMESTAMP) AS "Date", adj_close AS "Adj_Close", close AS "Close",
       high AS "High", low AS "Low", open AS "Open", volume AS "Volume"
FROM silver WHERE ticker = 'ZRVN' AND date > DATE '2024-01-01' AND date <= DATE '2024-06-30'
ORDER BY "Date" DESC
"""

FILTER_BY_SPEC_SQL = """
SELECT ticker, timezone('UTC', "Date") AS "Date", "Adj_Close", "Close", "High", "Low", "Open", "Volume",
       timezone('UTC', landed_at) AS landed_at, source_file
FROM price_bars WHERE "Adj_Close" IS NULL AND "Volume" IN (0)
"""

# Observations: every element of every document, values as doubles.
_OBSERVATIONS = """
WITH docs AS (
    SELECT series_id, source_file, timezone('UTC', landed_at) AS landed_at,
           json_transform(body, '{"observations":[{"realtime_start":"VARCHAR","realtime_end":"VARCHAR","date":"VARCHAR","value":"VARCHAR"}]}').observations AS obs
    FROM series_payloads
), el AS (
    SELECT series_id, source_file, landed_at, u.i AS pos,
           try_strptime(u.o.date, '%Y-%m-%d')::DATE AS date,
           TRY_CAST(u.o.value AS DOUBLE) AS value,
           try_strptime(u.o.realtime_start, '%Y-%m-%d')::DATE AS realtime_start,
           try_strptime(u.o.realtime_end, '%Y-%m-%d')::DATE AS realtime_end
    FROM docs, (SELECT unnest(obs) AS o, generate_subscripts(obs, 1) AS i) u
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY landed_at DESC, source_file DESC, pos DESC) AS rn
        FROM el WHERE date IS NOT NULL
    ) WHERE rn = 1
)
"""

SILVER_OBSERVATIONS_SQL = _OBSERVATIONS + """
SELECT l.series_id, l.date, l.value, c.frequency, c.geo, l.realtime_start, l.realtime_end,
       CAST(year(l.date) AS INTEGER) AS year, CAST(month(l.date) AS INTEGER) AS month, CAST(day(l.date) AS INTEGER) AS day,
       l.source_file AS _source_file
FROM latest l LEFT JOIN series_catalog c ON c.dataset = l.series_id
"""

OBSERVATIONS_AS_OF_VINTAGE_SQL = _OBSERVATIONS.replace(
    "FROM series_payloads", "FROM series_payloads WHERE landed_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00'"
) + "SELECT series_id, date, value, source_file AS _source_file FROM latest"

SERIES_STALENESS_REPORT_SQL = _OBSERVATIONS + """
, ld AS (SELECT series_id, max(date) FILTER (WHERE value IS NOT NULL) AS last_date FROM el GROUP BY series_id),
ll AS (SELECT series_id, max(timezone('UTC', landed_at)) AS last_landed FROM series_payloads GROUP BY series_id)
SELECT ll.series_id, c.frequency, ld.last_date, ll.last_landed,
       CAST(CAST(ll.last_landed AS DATE) - ld.last_date AS INTEGER) AS stale_days
FROM ll LEFT JOIN ld USING (series_id) LEFT JOIN series_catalog c ON c.dataset = ll.series_id
"""

SERIES_REVISION_REPORT_SQL = _OBSERVATIONS + """
, nn AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, date, source_file ORDER BY pos DESC) AS r
        FROM el WHERE value IS NOT NULL AND date IS NOT NULL
    ) WHERE r = 1
), g AS (
    SELECT series_id, date,
           arg_min(value, (landed_at, source_file)) AS first_value,
           arg_max(value, (landed_at, source_file)) AS last_value,
           count(DISTINCT value) AS versions
    FROM nn GROUP BY series_id, date
)
SELECT series_id, date, first_value, last_value, versions, last_value - first_value AS revision
FROM g WHERE versions > 1
"""

# Every value of the publication histories, once per series, date and day of publication.
_PUBLISHED = """
WITH docs AS (
    SELECT series_id, landed_at, source_file, json_extract(body, '$.observations[*]') AS obs
    FROM series_vintages WHERE json_valid(body)
), el AS (
    SELECT series_id, landed_at, source_file, unnest(obs) AS o, generate_subscripts(obs, 1) AS pos FROM docs
), typed_values AS (
    SELECT *, TRY_CAST(o ->> 'date' AS DATE) AS date, TRY_CAST(o ->> 'realtime_start' AS DATE) AS published_on,
           TRY_CAST(o ->> 'value' AS DOUBLE) AS value
    FROM el
), published AS (
    SELECT series_id, date, published_on, value FROM typed_values
    WHERE value IS NOT NULL AND date IS NOT NULL AND published_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, date, published_on ORDER BY landed_at DESC, source_file DESC, pos DESC
    ) = 1
), releases AS (
    SELECT p.series_id, any_value(c.symbol) AS symbol, date, min(published_on) AS first_release,
           arg_min(value, published_on) AS first_value, max(published_on) AS latest_release,
           arg_max(value, published_on) AS latest_value, arg_max(value, published_on) - arg_min(value, published_on) AS revision
    FROM published p JOIN series_catalog c ON c.dataset = p.series_id
    WHERE c.frequency = 'monthly' GROUP BY p.series_id, date
)
"""

INDICATOR_FIRST_RELEASE_SQL = _PUBLISHED + "SELECT * FROM releases"

_MONTHLY_MARKET = _SILVER_BARS.replace("WITH s AS (", ", s AS (", 1) + """
, month_end AS (
    SELECT ticker AS symbol, date_trunc('month', date)::DATE AS date, arg_max_null(adj_close, date) AS adj_close
    FROM silver GROUP BY ALL
), market AS (
    SELECT *, (adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 AS market_return
    FROM month_end
)
"""

POINT_IN_TIME_PANEL_SQL = _PUBLISHED + _MONTHLY_MARKET + """
, known AS (
    SELECT m.month, p.series_id, p.date, arg_max(p.value, p.published_on) AS value
    FROM (SELECT DISTINCT date AS month FROM market) m JOIN published p ON p.published_on <= last_day(m.month)
    GROUP BY ALL
), newest AS (
    SELECT *, lag(value, 12) OVER (PARTITION BY series_id, month ORDER BY date) AS base FROM known
    QUALIFY row_number() OVER (PARTITION BY series_id, month ORDER BY date DESC) = 1
), means AS (
    SELECT month, series_id, avg(value) AS value FROM known WHERE date_trunc('month', date) = month GROUP BY ALL
)
SELECT m.date, m.symbol, m.adj_close, m.market_return, vix.value AS "VIX", yield.value AS "US_10Y",
       fed.value AS "FED_FUNDS", fed.date AS fed_funds_date,
       (cpi.value / NULLIF(cpi.base, 0) - 1) * 100 AS "CPI_US", cpi.date AS cpi_date
FROM market m
LEFT JOIN means vix ON vix.month = m.date AND vix.series_id = 'VIXCLS'
LEFT JOIN means yield ON yield.month = m.date AND yield.series_id = 'DGS10'
LEFT JOIN newest fed ON fed.month = m.date AND fed.series_id = 'FEDFUNDS'
LEFT JOIN newest cpi ON cpi.month = m.date AND cpi.series_id = 'CPIAUCSL'
"""

RELEASE_MARKET_REACTION_SQL = _PUBLISHED + _SILVER_BARS.replace("WITH s AS (", ", s AS (", 1) + """
, rets AS (
    SELECT ticker, date, adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
    FROM silver WHERE adj_close IS NOT NULL
), days AS (
    SELECT date, avg(ret) * 100 AS day_return, row_number() OVER (ORDER BY date) AS n FROM rets WHERE ret IS NOT NULL GROUP BY date
), changes AS (
    SELECT *, first_value - lag(first_value) OVER (PARTITION BY series_id ORDER BY date) AS change FROM releases
), events AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY series_id, first_release ORDER BY date DESC) = 1
), reacted AS (
    SELECT e.*, (SELECT min(date) FROM days WHERE days.date >= e.first_release) AS reaction_date FROM events e
)
SELECT r.series_id, r.first_release AS release_date, r.date, r.first_value AS value, r.change, r.reaction_date, d.day_return,
       (SELECT CASE WHEN count(*) = 5 THEN sum(day_return) END FROM days x WHERE x.n BETWEEN d.n AND d.n + 4) AS five_day_return
FROM reacted r LEFT JOIN days d ON d.date = r.reaction_date
"""

MOMENTUM_BACKTEST_SQL = "WITH nothing AS (SELECT 1)" + _MONTHLY_MARKET + """
, ranked AS (
    SELECT a.symbol, (a.date + INTERVAL 1 MONTH)::DATE AS date, count(*) OVER (PARTITION BY a.date) AS n,
           row_number() OVER (PARTITION BY a.date ORDER BY a.adj_close / b.adj_close DESC, a.symbol) AS place
    FROM market a JOIN market b ON b.symbol = a.symbol AND b.date = a.date - INTERVAL 12 MONTH
    WHERE a.adj_close > 0 AND b.adj_close > 0
), months AS (
    SELECT r.date, count(*) FILTER (WHERE place <= ceil(n / 5)) AS n_held,
           avg(m.market_return) FILTER (WHERE place <= ceil(n / 5)) AS portfolio_return, avg(m.market_return) AS benchmark_return
    FROM ranked r LEFT JOIN market m ON m.symbol = r.symbol AND m.date = r.date
    WHERE r.date IN (SELECT date FROM market) GROUP BY r.date
)
SELECT a.*, (SELECT product(1 + coalesce(b.portfolio_return, 0) / 100) FROM months b WHERE b.date <= a.date) AS growth FROM months a
"""

CALENDAR_YEAR_OVER_YEAR_SQL = _OBSERVATIONS + """
, m AS (
    SELECT l.series_id, l.date, l.value FROM latest l JOIN series_catalog c ON c.dataset = l.series_id
    WHERE c.frequency = 'monthly'
)
SELECT a.series_id, a.date, a.value, (a.value / NULLIF(b.value, 0) - 1) * 100 AS yoy
FROM m a LEFT JOIN m b ON b.series_id = a.series_id AND b.date = a.date - INTERVAL 12 MONTH
"""

SELECT_OBSERVATIONS_SQL = _OBSERVATIONS + """
SELECT 'range' AS mode, series_id, date, value FROM latest
    WHERE date >= DATE '2024-01-01' AND date <= DATE '2024-03-31'
UNION ALL
SELECT 'latest', series_id, date, value FROM latest l
    WHERE date = (SELECT max(date) FROM latest x WHERE x.series_id = l.series_id)
"""

ORACLE_SQL = {
    "silver_bars": SILVER_BARS_SQL,
    "gold_fact_market_daily": GOLD_FACT_MARKET_DAILY_SQL,
    "cumulative_return": CUMULATIVE_RETURN_SQL,
    "drawdown_from_peak": DRAWDOWN_FROM_PEAK_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "bar_validation": BAR_VALIDATION_SQL,
    "bar_gap_report": BAR_GAP_REPORT_SQL,
    "select_bars": SELECT_BARS_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "filter_by_spec": FILTER_BY_SPEC_SQL,
    "silver_observations": SILVER_OBSERVATIONS_SQL,
    "observations_as_of_vintage": OBSERVATIONS_AS_OF_VINTAGE_SQL,
    "series_staleness_report": SERIES_STALENESS_REPORT_SQL,
    "series_revision_report": SERIES_REVISION_REPORT_SQL,
    "indicator_first_release": INDICATOR_FIRST_RELEASE_SQL,
    "calendar_year_over_year": CALENDAR_YEAR_OVER_YEAR_SQL,
    "select_observations": SELECT_OBSERVATIONS_SQL,
    "gold_intraday_candles_batch": FIVE_MINUTE_CANDLES_SQL,
    "hourly_candles": HOURLY_CANDLES_SQL,
    "candles_to_daily": DAILY_CANDLES_SQL,
    "candles_millisecond": MILLISECOND_CANDLES_SQL,
    "gold_intraday_candles_stream": CLOSED_FIVE_MINUTE_CANDLES_SQL,
    "trade_stream_chain": CLOSED_FIVE_MINUTE_CANDLES_SQL,
    "top_traded_symbols": TOP_TRADED_SYMBOLS_SQL,
    "late_trade_audit": LATE_TRADE_AUDIT_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
}


# Cube cells: every present offset of every document decoded with that
# document's own index, then the latest document per cell.
_CUBE_CELLS = """
WITH cdocs AS (
    SELECT dataset, source_file, timezone('UTC', landed_at) AS landed_at, body,
           CAST(json_extract(body, '$.id') AS VARCHAR[]) AS ids,
           CAST(json_extract(body, '$.size') AS BIGINT[]) AS sizes
    FROM cube_payloads
), ccells AS (
    SELECT d.*, k AS off FROM cdocs d, unnest(json_keys(body, '$.value')) AS t(k)
), dims AS (
    SELECT c.dataset, c.source_file, c.landed_at, c.off, c.body, u.i, u.dim, c.sizes[u.i] AS sz,
           CAST(coalesce(list_aggregate(c.sizes[u.i + 1:], 'product'), 1) AS BIGINT) AS stride
    FROM ccells c, (SELECT unnest(ids) AS dim, generate_subscripts(ids, 1) AS i) u
), coded AS (
    SELECT dims.*, idx.code
    FROM dims, LATERAL (
        SELECT k AS code FROM unnest(json_keys(body, '$.dimension."' || dim || '".category.index')) AS j(k)
        WHERE CAST(json_extract(body, '$.dimension."' || dim || '".category.index."' || k || '"') AS BIGINT)
              = (CAST(off AS BIGINT) // stride) % sz
    ) idx
), per_cell AS (
    SELECT dataset, source_file, landed_at, off, any_value(body) AS body,
           max(code) FILTER (WHERE dim = 'geo') AS geo,
           max(code) FILTER (WHERE dim = 'time') AS time_code,
           max(code) FILTER (WHERE dim = 'freq') AS freq_code,
           string_agg(code, '.' ORDER BY i) FILTER (WHERE dim NOT IN ('geo', 'time')) AS series_code,
           map(list(dim ORDER BY i), list(code ORDER BY i)) AS dmap
    FROM coded GROUP BY dataset, source_file, landed_at, off
), decoded AS (
    SELECT dataset, geo, series_code, CAST(strptime(time_code, '%Y-%m') AS DATE) AS date,
           CAST(json_extract(body, '$.value."' || off || '"') AS DOUBLE) AS value,
           json_extract_string(body, '$.dimension.geo.category.label."' || geo || '"') AS geo_label,
           lower(json_extract_string(body, '$.dimension.freq.category.label."' || freq_code || '"')) AS frequency,
           json_extract_string(body, '$.status."' || off || '"') AS status,
           json_extract_string(body, '$.updated') AS updated,
           source_file AS _source_file, landed_at, dmap
    FROM per_cell
), cube_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, geo, series_code, date
                                     ORDER BY landed_at DESC, _source_file DESC) AS rn
        FROM decoded
    ) WHERE rn = 1
)
"""

SILVER_CUBE_OBSERVATIONS_SQL = _CUBE_CELLS + """
SELECT dataset, geo, series_code, date, value, geo_label, frequency, status, updated, _source_file FROM cube_latest
"""

_SLICED = """
, sliced AS (
    SELECT l.*, c.symbol, c.frequency AS catalog_frequency
    FROM cube_latest l JOIN series_catalog c ON c.dataset = l.dataset AND c.slice IS NOT NULL
    WHERE NOT EXISTS (
        SELECT 1 FROM unnest(string_split(c.slice, ';')) AS p(pair)
        WHERE l.dmap[split_part(pair, '=', 1)] IS DISTINCT FROM split_part(pair, '=', 2)
    )
)
"""

SLICE_CUBE_SQL = _CUBE_CELLS + _SLICED + """
SELECT dataset, geo, series_code, date, value, geo_label, frequency, status, updated, _source_file FROM sliced
"""

CUBE_GEO_INFLATION_RANK_SQL = _CUBE_CELLS + """
, r AS (
    SELECT date, geo, geo_label, value,
           row_number() OVER (PARTITION BY date ORDER BY value DESC, geo) AS rank
    FROM cube_latest WHERE dataset = 'prc_hicp_manr' AND series_code = 'M.CP00.RCH_A' AND value IS NOT NULL
)
SELECT date, CAST(rank AS INTEGER) AS rank, geo, geo_label, value FROM r WHERE rank <= 5
"""

SELECT_PERIODS_SQL = _CUBE_CELLS + """
SELECT dataset, geo, series_code, date, value, geo_label, frequency, status, updated, _source_file
FROM cube_latest WHERE date >= DATE '2025-03-01' AND date < DATE '2025-09-01'
"""

# The long indicator table, from the latest observations and sliced cube cells.
_FACT_MACRO = (
    _OBSERVATIONS
    + _CUBE_CELLS.replace("WITH cdocs AS (", ", cdocs AS (", 1)
    + _SLICED
    + """
, long AS (
    SELECT c.symbol, l.date, l.value, c.frequency, c.geo
    FROM latest l JOIN series_catalog c ON c.dataset = l.series_id
    UNION ALL
    SELECT symbol, date, value, catalog_frequency, geo FROM sliced
), fact_macro AS (
    SELECT symbol, date,
           CASE WHEN symbol = 'CPI_US'
                THEN (value / NULLIF(lag(value, 12) OVER (PARTITION BY symbol, geo ORDER BY date), 0) - 1) * 100
                ELSE value END AS value,
           frequency, geo,
           CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
    FROM long
)
"""
)

GOLD_FACT_MACRO_SQL = _FACT_MACRO + "SELECT * FROM fact_macro"

GOLD_FACT_MACRO_2025_SQL = _FACT_MACRO + "SELECT * FROM fact_macro WHERE year = 2025"

_WIDE = """
, ind AS (
    SELECT symbol, date, value FROM fact_macro
    WHERE symbol IN ('VIX', 'US_10Y', 'FED_FUNDS', 'CPI_US', 'HICP_EU', 'BUSINESS_SENTIMENT_EU')
    UNION ALL
    SELECT 'INDUSTRIAL_PRODUCTION_EU_YOY', date,
           (value / NULLIF(lag(value, 12) OVER (ORDER BY date), 0) - 1) * 100
    FROM fact_macro WHERE symbol = 'INDUSTRIAL_PRODUCTION_EU'
), per_month AS (
    SELECT date_trunc('month', date)::DATE AS month_date, symbol,
           avg(value) AS mean_value, arg_max_null(value, (date, value)) AS last_value
    FROM ind GROUP BY ALL
), wide AS (
    SELECT month_date AS date,
           max(mean_value) FILTER (WHERE symbol = 'VIX') AS "VIX",
           max(mean_value) FILTER (WHERE symbol = 'US_10Y') AS "US_10Y",
           max(last_value) FILTER (WHERE symbol = 'FED_FUNDS') AS "FED_FUNDS",
           max(last_value) FILTER (WHERE symbol = 'CPI_US') AS "CPI_US",
           max(last_value) FILTER (WHERE symbol = 'HICP_EU') AS "HICP_EU",
           max(last_value) FILTER (WHERE symbol = 'INDUSTRIAL_PRODUCTION_EU_YOY') AS "INDUSTRIAL_PRODUCTION_EU_YOY",
           max(last_value) FILTER (WHERE symbol = 'BUSINESS_SENTIMENT_EU') AS "BUSINESS_SENTIMENT_EU"
    FROM per_month GROUP BY month_date
)
"""

INDICATOR_MONTHLY_WIDE_SQL = _FACT_MACRO + _WIDE + "SELECT * FROM wide"

_PANEL = (
    _FACT_MACRO
    + _WIDE
    + _SILVER_BARS.replace("WITH s AS (", ", s AS (", 1)
    + """
, month_end AS (
    SELECT ticker AS symbol, date_trunc('month', date)::DATE AS date, arg_max_null(adj_close, date) AS adj_close
    FROM silver GROUP BY ALL
), market AS (
    SELECT *, (adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 AS market_return
    FROM month_end
), panel AS (
    SELECT m.date, m.symbol, m.adj_close, m.market_return, w."VIX", w."US_10Y", w."FED_FUNDS", w."CPI_US", w."HICP_EU",
           w."INDUSTRIAL_PRODUCTION_EU_YOY", w."BUSINESS_SENTIMENT_EU",
           CAST(year(m.date) AS INTEGER) AS year, CAST(month(m.date) AS INTEGER) AS month
    FROM market m LEFT JOIN wide w ON w.date = m.date
)
"""
)

GOLD_FACT_MARKET_MACRO_SQL = _PANEL + "SELECT * FROM panel"

PANEL_FORWARD_RETURNS_SQL = _PANEL + """
SELECT a.* EXCLUDE (adj_close, year, month), b.market_return AS next_return
FROM panel a LEFT JOIN panel b ON b.symbol = a.symbol AND b.date = a.date + INTERVAL 1 MONTH
"""

MARKET_BREADTH_SQL = _PANEL + """
SELECT date, count(*) FILTER (WHERE market_return > 0) AS n_up, count(*) FILTER (WHERE market_return < 0) AS n_down,
       count(*) FILTER (WHERE market_return = 0) AS n_flat, count(*) FILTER (WHERE market_return IS NULL) AS n_null,
       CASE WHEN count(*) FILTER (WHERE market_return > 0) + count(*) FILTER (WHERE market_return < 0) > 0
            THEN count(*) FILTER (WHERE market_return > 0)
                 / (count(*) FILTER (WHERE market_return > 0) + count(*) FILTER (WHERE market_return < 0)) END AS breadth
FROM panel GROUP BY date
"""

TOP_MONTHLY_RETURNS_SQL = _PANEL + """
, r AS (
    SELECT date, symbol, market_return,
           row_number() OVER (PARTITION BY date ORDER BY market_return DESC, symbol) AS rank
    FROM panel WHERE market_return IS NOT NULL
)
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, market_return FROM r WHERE rank <= 5
"""

PANEL_COVERAGE_SQL = _PANEL + """
, coverage AS (
    SELECT date, count(*) AS n_symbols,
           count("VIX") > 0 AS "VIX", count("US_10Y") > 0 AS "US_10Y", count("FED_FUNDS") > 0 AS "FED_FUNDS",
           count("CPI_US") > 0 AS "CPI_US", count("HICP_EU") > 0 AS "HICP_EU",
           count("INDUSTRIAL_PRODUCTION_EU_YOY") > 0 AS "INDUSTRIAL_PRODUCTION_EU_YOY",
           count("BUSINESS_SENTIMENT_EU") > 0 AS "BUSINESS_SENTIMENT_EU"
    FROM panel GROUP BY date
)
SELECT date, indicator, has_value, n_symbols FROM coverage
UNPIVOT (has_value FOR indicator IN ("VIX", "US_10Y", "FED_FUNDS", "CPI_US", "HICP_EU",
                                      "INDUSTRIAL_PRODUCTION_EU_YOY", "BUSINESS_SENTIMENT_EU"))
"""

RETURN_INDICATOR_CORRELATION_SQL = _PANEL + """
, c AS (
    SELECT symbol,
           count(*) FILTER (WHERE market_return IS NOT NULL AND "VIX" IS NOT NULL) AS n,
           corr(market_return, "VIX") FILTER (WHERE market_return IS NOT NULL AND "VIX" IS NOT NULL) AS r,
           var_samp(market_return) FILTER (WHERE market_return IS NOT NULL AND "VIX" IS NOT NULL) AS vx,
           var_samp("VIX") FILTER (WHERE market_return IS NOT NULL AND "VIX" IS NOT NULL) AS vy
    FROM panel GROUP BY symbol
)
SELECT symbol, n, CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN r END AS corr FROM c
"""

RETURN_VS_INDICATOR_SQL = _PANEL + """
SELECT date, symbol, "VIX", market_return FROM panel
WHERE symbol = 'ZRVN' AND date > DATE '2022-12-31' AND date <= DATE '2025-12-31'
"""

COMPARE_INDICATORS_SQL = _FACT_MACRO + """
SELECT symbol, date, value FROM fact_macro
WHERE symbol IN ('VIX', 'US_10Y') AND date > DATE '2024-01-01' AND date <= DATE '2024-12-31'
"""

DAILY_MEAN_BY_SYMBOL_SQL = _FACT_MACRO + _SILVER_BARS.replace("WITH s AS (", ", s AS (", 1) + """
SELECT 'macro' AS fact, symbol, CAST(date AS TIMESTAMP) AS day, avg(value) AS avg_value FROM fact_macro GROUP BY ALL
UNION ALL
SELECT 'market', ticker, CAST(date AS TIMESTAMP), avg(close) FROM silver GROUP BY ALL
"""

ORACLE_SQL.update({
    "silver_cube_observations": SILVER_CUBE_OBSERVATIONS_SQL,
    "slice_cube": SLICE_CUBE_SQL,
    "cube_geo_inflation_rank": CUBE_GEO_INFLATION_RANK_SQL,
    "select_periods": SELECT_PERIODS_SQL,
    "gold_fact_macro": GOLD_FACT_MACRO_SQL,
    "gold_fact_macro_partition_refresh": GOLD_FACT_MACRO_2025_SQL,
    "indicator_monthly_wide": INDICATOR_MONTHLY_WIDE_SQL,
    "gold_fact_market_macro": GOLD_FACT_MARKET_MACRO_SQL,
    "raw_to_panel_refresh": GOLD_FACT_MARKET_MACRO_SQL,
    "panel_forward_returns": PANEL_FORWARD_RETURNS_SQL,
    "market_breadth": MARKET_BREADTH_SQL,
    "top_monthly_returns": TOP_MONTHLY_RETURNS_SQL,
    "panel_coverage": PANEL_COVERAGE_SQL,
    "return_indicator_correlation": RETURN_INDICATOR_CORRELATION_SQL,
    "return_vs_indicator": RETURN_VS_INDICATOR_SQL,
    "compare_indicators": COMPARE_INDICATORS_SQL,
    "daily_mean_by_symbol": DAILY_MEAN_BY_SYMBOL_SQL,
})

INTRADAY_HISTORY_SQL = f"""
SELECT * FROM ({FIVE_MINUTE_CANDLES_SQL}) WHERE symbol = 'QRZT' ORDER BY trade_timestamp
"""

MINUTE_MEAN_CLOSE_SQL = f"""
SELECT date_trunc('minute', trade_timestamp) AS minute, avg(close) AS avg_close
FROM ({FIVE_MINUTE_CANDLES_SQL}) WHERE symbol = 'QRZT' GROUP BY 1 ORDER BY 1
"""

INDICATOR_AR1_FORECAST_SQL = _FACT_MACRO + """
, m AS (
    SELECT symbol, date, value, lag(value) OVER (PARTITION BY symbol ORDER BY date) AS prev
    FROM fact_macro WHERE frequency = 'monthly' AND value IS NOT NULL
), fit AS (
    SELECT symbol, count(prev) AS n, regr_slope(value, prev) AS slope, regr_intercept(value, prev) AS icpt,
           var_samp(prev) AS vx, max(date) AS last_date, arg_max(value, date) AS last_value
    FROM m GROUP BY symbol
)
SELECT symbol, n,
       CASE WHEN n >= 3 AND vx > 0 THEN icpt END AS c,
       CASE WHEN n >= 3 AND vx > 0 THEN slope END AS phi,
       last_date, CAST(last_date + INTERVAL 1 MONTH AS DATE) AS forecast_date,
       CASE WHEN n >= 3 AND vx > 0 THEN icpt + slope * last_value END AS forecast
FROM fit
"""

ORACLE_SQL.update({
    "intraday_history": INTRADAY_HISTORY_SQL,
    "minute_mean_close": MINUTE_MEAN_CLOSE_SQL,
    "indicator_ar1_forecast": INDICATOR_AR1_FORECAST_SQL,
})

ORACLE_SQL.update({
    "candle_rollup_stream": CANDLE_ROLLUP_SQL,
    "market_daily_stream": GOLD_FACT_MARKET_DAILY_SQL,
    "point_in_time_panel": POINT_IN_TIME_PANEL_SQL,
    "release_market_reaction": RELEASE_MARKET_REACTION_SQL,
    "momentum_backtest": MOMENTUM_BACKTEST_SQL,
})
