"""Site, outlet and subscriber analytics for a mobile network, on Apache Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations and ``sources``
reads and writes tables. ``plans`` (batch) and ``streaming`` compose them into the business jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few numpy helpers by value with their tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
