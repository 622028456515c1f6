"""crowdlabel: crowd-annotated text to curated datasets and evaluated classifiers, on Spark.

The library is a set of DataFrame -> DataFrame operators (``crowdlabel.operators``),
table readers and writers (``crowdlabel.sources``), column-expression helpers
(``crowdlabel.functions``), end-to-end jobs over a folder of tables
(``crowdlabel.plans``) and incremental jobs (``crowdlabel.streaming``).
"""

__all__ = ["labels", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions handed to Python workers (Pandas UDF bodies) are shipped by value,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
