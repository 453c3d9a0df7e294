"""hanprep: Spark jobs that prepare Korean careers data for model training.

The library turns three kinds of raw input into clean tables:

* the log of model calls made to turn an interview question bank into
  answer/feedback training pairs (``plans.generation_log``, ``plans.datasets``),
* stored company listing and profile pages (``plans.companies``),
* résumé pages and the replies of a fact-extraction model (``plans.resumes``).

Every operator is a plain function from DataFrames or Columns to DataFrames or
Columns, usable with ``DataFrame.transform``.  Work runs as Spark jobs; Python
runs only inside Arrow-batched stages for HTML parsing, model calls and JSON
framing.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions of this package used inside Python stages are shipped to the
# executors by value, so executors need pandas and pyarrow but not this package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
