"""Tabular model training, evaluation and scoring as Spark jobs.

Each package imports only from those before it: ``functions`` (column expressions), ``tables``
(storage and joins), ``operators`` (DataFrame transforms), ``sources`` (readers and parsers),
``models``, ``streaming``, ``plans`` (the jobs for each dataset) and ``cli``.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
