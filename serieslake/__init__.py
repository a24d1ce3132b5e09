"""serieslake: a Spark-native lakehouse for market and economic time series.

Raw feeds (daily price bars, observation-service documents, statistical
cubes and streamed trade messages) move through Bronze (ingested), Silver
(typed) and Gold (analytic) tables.  Every step is a DataFrame-to-DataFrame
function or a Structured Streaming query, so Catalyst plans the work and the
same code runs on a laptop session or a large cluster.
"""

__version__ = "0.1.0"
