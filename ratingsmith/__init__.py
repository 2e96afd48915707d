"""ratingsmith: product ratings and recommendations on Spark.

The package turns a product catalogue, rating files, a rating store and an
application log into popularity statistics, factor models, per-user top-k
lists, item-to-item similarity and continuously refreshed recommendations.

Layout:

* ``functions``  column expressions (text cleaning, number checks, months, vectors)
* ``sources``    readers, parsers and writers for the service's tables and logs
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      ready-to-run reports and jobs over a folder of tables
* ``streaming``  Structured Streaming jobs over the log topic
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise the package's functions by value into Python tasks.

    Pandas kernels and streaming state functions defined here then run on
    executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
