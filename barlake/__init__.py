"""barlake: a PySpark library for daily market bars.

It ingests price bars, symbol lists and landed CSV files, checks and repairs
their quality, computes returns and technical indicators, publishes bronze,
silver and gold tables, answers parameterised market questions, extracts rows
from fetched web pages and workbooks, prepares forecast features and runs
price streams.  Every operator is a DataFrame-to-DataFrame function so that
Catalyst plans the whole job; the ``plans`` package wires them to tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks that run
    grouped pandas functions work even where the package is not installed
    on the executors."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
