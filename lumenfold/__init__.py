"""lumenfold: panel, text, sensor and budgeted-selection analytics as Spark jobs.

Every job is a function from DataFrames (or a folder of Parquet tables) to
DataFrames.  The heavy lifting is expressed with the DataFrame API so that
Catalyst prunes columns, pushes filters into the Parquet scans and picks join
strategies; Python runs only inside Arrow-batched grouped or partition-wise
functions where a numerical routine has no SQL form.
"""

__version__ = "0.1.0"

# Python functions that run inside Spark tasks are shipped by value, so
# executors do not need this package installed or on their import path.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
