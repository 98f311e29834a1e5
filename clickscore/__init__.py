"""clickscore: campaign click-fraud scoring on Apache Spark.

Clicks arrive already labelled as fake or genuine. The library decodes raw
JSON click records, keeps all-time total and fake counts per campaign, and
publishes each campaign's share of fake clicks, as a batch table or as a
restartable Structured Streaming job. Around that core it offers the reports
a data team needs to run such a scorer: topic completeness and consumer lag,
decode quality, event-time views, cookie behaviour, sketches and a classifier.

Packages:
  functions  column expressions (flag mapping, ratio, time parsing, hashing)
  operators  DataFrame-to-DataFrame building blocks
  sources    reading tables and topics, writing sinks
  plans      named jobs over a folder of tables, taking (spark, tables_dir)
  streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions shipped to executors (pandas UDFs, mapInPandas and state
# functions) are pickled by value, so executors need PySpark but not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
