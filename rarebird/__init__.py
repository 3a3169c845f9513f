"""rarebird: rare-event (fraud) detection pipelines on Apache Spark.

Ingest delivered application files, profile and encode the applications,
select features, rebalance the rare class, train tree ensembles and evaluate
them at a chosen false-positive rate.  Every data-sized step is a Spark
DataFrame operation; only small statistics tables reach the driver.
"""

__version__ = "0.1.0"
