"""Text corpus preprocessing for language model training.

Row-wise operators return the ``keep`` columns followed by their computed columns. A computed
column replaces a ``keep`` column with the same name; all other input columns are dropped.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
