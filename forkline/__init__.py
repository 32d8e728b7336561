"""forkline: restaurant-review recommendation data work on Apache Spark.

The package turns a business catalogue and a review log into model-ready
training splits, fits and evaluates rating models, retrieves top-k
recommendations, profiles the data and computes service metrics over a
request log, as a batch job or a Structured Streaming query.

Layout:

- ``forkline.sources``    declared schemas, readers and writers
- ``forkline.functions``  reusable Column expressions
- ``forkline.operators``  DataFrame -> DataFrame building blocks
- ``forkline.plans``      whole jobs over a folder of tables
- ``forkline.streaming``  continuous versions of the service jobs
"""

__version__ = "0.1.0"
