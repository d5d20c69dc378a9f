"""stayflow: stay analytics over arrival and departure event feeds, on Spark.

The library cleans raw intake and outcome feeds, pairs each subject's latest
arrival with its latest departure, builds a small mart (fact, rollup and
dimension tables) and derives reports and dashboard-ready datasets from it.
Every step is a DataFrame-to-DataFrame function built from native Spark
expressions, so Catalyst plans the whole chain and the work scales with the
cluster.
"""

__version__ = "0.1.0"
