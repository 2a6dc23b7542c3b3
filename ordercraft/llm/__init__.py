"""Text and vector operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames, and a thin
function of (spark, root) that applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Helpers travel to Python workers by value, so executors need this package's
# libraries but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
