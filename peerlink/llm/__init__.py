"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a function of DataFrames and, below it, the
job that applies it to the ``documents`` table.  Nothing else in the package
imports this subpackage.

Unless an operator says otherwise: a null text counts as an empty text, a null
id is kept and stays null, rows repeated under one id are each treated as a row
of their own, an empty table gives an empty result with the same columns, and
columns other than the named id and text columns are ignored, whatever their names.
"""

import sys

from pyspark import cloudpickle

# Executors get these functions with the tasks that use them and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
