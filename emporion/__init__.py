"""emporion: commerce analytics on Apache Spark.

Loads marketplace order tables, a clickstream and campaign figures, cleans them
into staged relations, builds a star schema (order, item, RFM, event and
marketing facts plus customer, product and date dimensions) and answers
business questions over it: revenue KPIs, cohort retention, RFM segments,
conversion funnels, A/B significance, channel efficiency and delivery risk,
with data-quality checks and profiling alongside.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except bounded helper values (a count, a sample of
sort keys for exact quantiles).
"""

__version__ = "0.1.0"
