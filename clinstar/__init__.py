"""clinstar: a Spark-native warehouse for clinical-trial registry exports.

The library turns raw registry exports (multi-line CSV files or their tabular
form) into a star schema -- a staging table, four hash-keyed entity
dimensions, a calendar and a trial fact -- and answers report, profiling and
audit questions over it.  Every operator is a plain function from DataFrame to
DataFrame built on Spark's own expressions, so Catalyst plans, prunes and
pushes down the work; the jobs in :mod:`clinstar.plans` wire operators to
tables, and :mod:`clinstar.streaming` runs the loads continuously.
"""

__version__ = "0.1.0"
