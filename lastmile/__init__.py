"""Fleet and last-mile delivery analytics on Apache Spark.

The package is a set of pure functions from DataFrames to DataFrames, with
reading and writing kept at the edges:

* ``lastmile.sources``    - declared-schema readers and writers for the
  operational store, the warehouse and copies of it.
* ``lastmile.functions``  - reusable column expressions (rounding, time
  differences, distances, keys).
* ``lastmile.operators``  - reports, data-quality checks, delivery metrics,
  star-schema loading, warehouse marts, request handling and planning.
* ``lastmile.streaming``  - Structured Streaming jobs over the delivery status
  stream and the vehicle request stream.
* ``lastmile.plans``      - runnable jobs that read a folder of tables, call the
  operators and return a result DataFrame.
"""

__version__ = "0.1.0"
