"""tillage: cleaning, profiling, feature preparation, regression and time-series
analysis of raw tables, written as Spark jobs.

Every operator is a function from DataFrames (and plain arguments) to a
DataFrame, so operators compose with ``DataFrame.transform``.  Work that grows
with the data runs on executors; only fitted parameters (a handful of numbers
per model or per series) ever reach the Spark driver.

Layout:

* ``sources``   -- table and CSV readers and writers.
* ``functions`` -- column expressions (number and date parsing, text, hashing)
                   and small numeric helpers (t and F distributions).
* ``operators`` -- reusable DataFrame operators: cleaning, profiling,
                   distributions, daily tables, features, regression,
                   time series, similarity.
* ``plans``     -- the domain jobs (airport flows, house sales, search
                   volume) that bind operators to named input tables.
* ``streaming`` -- incremental versions of the daily flow jobs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value into Python tasks, so
    executors run the UDF helpers without the package installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
