"""lakeloom: DataFrame jobs for rental analytics, review cleaning and bike-ride loads on Spark.

Subpackages:

* ``functions``  column expressions (text cleaning, timestamp parsing, keys, JSON)
* ``operators``  reusable DataFrame operators (tie-aware ranking, upserts, cleaning)
* ``sources``    readers and writers (CSV, JSON, JDBC, Parquet, partitioned publishes)
* ``plans``      the end-to-end jobs over the rental, review and ride tables
* ``streaming``  Structured Streaming versions of the file-arrival jobs
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
