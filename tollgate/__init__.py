"""Withdrawal risk screening on Spark.

The package turns a change feed of withdrawals into feature rows, keeps the
address enrichment caches fresh, and decides PASS, HOLD or REJECT with a
prioritised rule table and an optional reviewer, all as DataFrame functions.

Layout:

- ``sources``: reading the keyed tables, decoding change messages and handler
  payloads.
- ``functions``: column helpers shared by the operators (JSON truthiness,
  list activity, time conversions).
- ``operators``: the batch operators, each a function from DataFrames to a
  DataFrame.
- ``plans``: runnable jobs of ``(spark, tables_dir)`` that read the tables and
  call the operators.
- ``streaming``: Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
