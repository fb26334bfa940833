"""Preparing text corpora for language-model training, as Spark jobs.

The package's functions travel to the executors with each job, so a cluster
needs only the general Python packages (numpy, pyarrow, pandas,
pyahocorasick) installed, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
