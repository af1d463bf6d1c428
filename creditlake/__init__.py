"""creditlake: consumer-lending data pipelines on Spark.

The package cleans raw lending feeds (customers, accounts, loans, payments,
credit history, investor stakes and daily customer drops) into keyed,
load-stamped Parquet stores, registers them in the Spark catalog, answers
customer, loan and investor questions, and scores borrowers with a
configurable rule-based scorecard.

Layout:

- ``functions``  column expressions (text parsing, keys, scorecard rules)
- ``sources``    feed readers, the load store and catalog helpers
- ``operators``  DataFrame -> DataFrame transformations
- ``plans``      end-to-end jobs that read a folder of raw tables
- ``streaming``  Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
