"""DataFrame operators: bars, observations, cubes, series, candles, trades, analytics."""
