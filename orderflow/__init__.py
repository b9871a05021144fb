"""orderflow: reconciling marketplace orders with returns on Apache Spark.

Sellers drop CSV batches of orders and returns into a landing zone. orderflow
discovers the batches, checks their headers, normalises keys and dates,
left-joins returns onto orders and publishes the result as Parquet, and it
reports on the landing zone, the notifications, the job runs and the returns
themselves. Every job is a plain function over DataFrames or over a folder of
Parquet tables, built from Spark SQL, DataFrame and Structured Streaming
operators.
"""

__version__ = "0.1.0"
