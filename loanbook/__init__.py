"""Consumer-loan analytics on Spark.

Raw loans, payments and customers are cleaned into staging tables, shaped
into borrower, product, geography and calendar dimensions and into loan and
payment facts, and aggregated into marts for default risk, product
penetration, monthly cohort performance and customer segmentation. Facts are
kept current by keyed incremental merges, in batch or as a stream, and data
quality checks run as Spark jobs.
"""

__version__ = "0.1.0"
