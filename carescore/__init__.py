"""carescore: customer-experience scoring and drill-down analytics on Spark.

Support calls, trouble tickets, outages and field activities are turned into a
0-1000 score, a category band and recency features for every customer.  Runs
are kept as a partitioned history that summaries, trends, drill-downs,
customer lists, journeys and text briefs read.  Every job is a DataFrame plan
built from Spark's own functions; weights and gateway rules are input data.
"""

DEFAULT_AS_OF = "2026-07-01 00:00:00"
