"""spendlens: marketing-spend measurement and planning on Apache Spark.

The library turns raw advertising tables (campaign report lines, keyword
reports, product sales and costs, customer touchpoints, lift experiments,
cash receipts, budget bounds and a stream of observed rewards) into
attribution, cost-adjusted returns, forecasts, budget allocations,
data-quality checks and report tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet
scan and plan shuffles.  Jobs that need a whole table (``spendlens.plans``)
take a ``SparkSession`` and the folder that holds the tables.
"""

__version__ = "0.1.0"
