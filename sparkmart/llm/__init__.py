"""Operators that prepare a text corpus for training a language model.

Every operator takes DataFrames and input column names; ``queries`` applies each one to a folder of
tables. Extra columns never affect an operator, regardless of their names. When an operator adds
columns to its input, they overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
