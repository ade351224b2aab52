"""Spark jobs that screen large grids of RSI threshold rules over daily price tables.

The package turns raw price deliveries into current bars, computes the Relative
Strength Index, expands rule parameters into a rule table, derives every rule's
daily and monthly returns and risk metrics, and compares the best rules of a
look-back period with their later results, once or as a walk-forward study.
Every step is a DataFrame transformation; nothing is looped over on the driver.
"""

import sys

from pyspark import cloudpickle

# Python workers get the package's functions whole, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "storage"]
