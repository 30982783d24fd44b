"""Mobility analytics on Spark for mobile-network signalling records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run on executors by value, so executors need numpy,
# pandas and pyarrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
