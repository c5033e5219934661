"""parcelstat: order-fulfilment analytics on Spark.

The library profiles raw marketplace tables, fixes values without dropping rows,
builds a star schema with delivery flags and durations, checks it with a
data-quality suite and answers business questions about late deliveries.
Every operator takes and returns Spark DataFrames and runs distributed.
"""

__version__ = "0.1.0"
