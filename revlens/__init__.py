"""revlens: customer-review analytics and tender triage on Spark.

The package is a set of plain functions from DataFrames to DataFrames,
grouped by layer:

* ``functions``  column expressions (text cleaning, JSON repair, ids, numbers)
* ``sources``    readers and writers for tables, staged CSV batches and feeds
* ``operators``  reusable relational building blocks (mention explode, shares,
                 earliest-copy selection, connected components, phrase matching)
* ``plans``      the jobs themselves: reports, dashboard data sets, collection,
                 ingest, enrichment and tender triage
* ``streaming``  Structured Streaming versions of ingest, counts and triage
* ``jobs``       one ``(spark, root)`` entry point per job, reading the tables
                 found under ``root``
"""

import sys

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers that run
    its vectorised UDFs need not have the package installed."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_code_with_tasks()
