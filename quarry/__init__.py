"""quarry: table studies as Spark jobs.

The package turns raw exports (rentals, store sales, speed-dating encounters,
short labelled texts, stored API replies and crawled pages, note sequences and
price requests) into findings, fitted models and scored predictions.  Every
operator is a function over Spark DataFrames or Columns; the study jobs in
``quarry.plans`` compose them and take ``(spark, tables_dir)`` so they run the
same way on a laptop and on a cluster.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (mapInPandas bodies and the
# helpers they call) are shipped by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
