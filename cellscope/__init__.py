"""cellscope: mobile-network log analytics on Spark DataFrames.

The package turns raw operator logs (signalling events, location updates,
daily usage records, labelled web traffic, dwell archives and station
dictionaries) into typed tables and answers four families of questions:

* location: where each subscriber stays during chosen hours of the day;
* usage: per-subscriber usage roll-ups with recency and home region;
* generic aggregation: counts and sums by any columns of a delimited log;
* station export: base-station coordinates as CSV or JSON.

Every operator is a plain function from DataFrames to a DataFrame built on
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
