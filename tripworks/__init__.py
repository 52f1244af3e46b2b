"""tripworks: trip and ride-event analytics on Spark.

Loads monthly taxi feeds into a Parquet lake, models them as a star schema,
produces revenue and route reports, runs data tests, trains and explains a tip
regression, and counts, windows, joins and routes ride-message streams.

Every job is a DataFrame plan: Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles; Python runs only in a few Arrow-batched
helpers.
"""

__all__ = ["session"]
