"""fleethealth: database fleet health checks as Spark DataFrame jobs.

The package turns exported catalog views and raw collector files of a fleet of
Oracle databases into typed DataFrames and computes storage, backup,
replication, redo, session and alert-log health across any number of
databases and weekly snapshots.

Layout:

* ``sources``   - readers with declared schemas and file catalogs.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - ``DataFrame -> DataFrame`` checks, parsers and verdicts.
* ``plans``     - jobs that read a table folder and compose operators, and
                  the jobs that write result tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, applyInPandas) receive this package's functions
# by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
