"""pricecast: next-day price forecasting from daily prices and headline sentiment, on Spark.

The package is organised by what each part contributes to a Spark job:

* ``sources``   - readers for headline feeds, price files, model weight tables and a
                  small commit protocol for stage tables that must never be read half-written.
* ``functions`` - Column-level building blocks (strict date/time parsing, tokenising,
                  sentiment arithmetic, regression metric expressions).
* ``operators`` - DataFrame-to-DataFrame steps: scoring, calendar series, forward
                  windows, trailing news, feature vectors, seeded ordering, the regressor.
* ``plans``     - whole jobs over a folder of tables, each a function of
                  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the scoring, counting and window jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, mapInPandas) carry this package's functions with them, so
# workers need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
