"""jobflow: ingest, enrich and search job postings with Spark.

The package is a set of DataFrame-to-DataFrame functions shared by batch
and streaming jobs:

- ``sources``   read fetched pages, feeds, dimension files, databases and the lake
- ``functions`` column expressions (JSON payloads, search patterns, ID checks, HTML)
- ``operators`` relational building blocks (enrichment, search, dialogue fold, ...)
- ``sinks``     lake, outbox, stream, dimension and catalog writers
- ``streaming`` Structured Streaming jobs built from the same operators
- ``plans``     end-to-end jobs that read the base tables and return a DataFrame
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (HTML parsing, the dialogue scan,
# keyword matching, fetching, streaming state) are shipped with the task by
# value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
