"""ludex: game-market analytics on Spark.

Market reports, user-state jobs, recommendations and price models over a
game-store purchases export, written as DataFrame / Spark SQL / Spark ML /
Structured Streaming jobs so that all heavy work runs on the cluster.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's code to Python workers with the functions that use
    # it, so executors need no installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
