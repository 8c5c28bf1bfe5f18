"""Spark-native analytics for two message-stream jobs.

* Word count: NSQ deliveries -> UTF-8 text -> words split on single spaces
  -> counts per one-second batch -> preview and ``(word,count)`` text lines.
* Traffic-flow forecast: Kafka flow records -> ``;``-separated numbers ->
  14-value frames per detector -> scaled flows -> recurrent model scored on
  the executors -> piecewise correction -> output messages and reports.

Every step is a ``DataFrame -> DataFrame`` function built from Spark column
expressions, so the same code serves batch tables and Structured Streaming.
Python only runs where Spark has no operator: model scoring (Arrow batches)
and per-detector stream state.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
