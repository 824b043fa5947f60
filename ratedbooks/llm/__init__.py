"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Both may be null or duplicated.
Operators may evaluate their input more than once, so it must be deterministic. Results are backed
by scratch tables in ``spark.checkpoint.dir``; write the results inside a ``scratch_scope`` to
clean up those tables as soon as the scope exits.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
