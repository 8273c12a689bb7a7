"""shoplens: e-commerce clickstream, change-capture and order analytics on Spark.

The package is organised by what each layer does:

* ``functions`` - column expressions: wire decoding, validation reasons, period keys.
* ``operators`` - DataFrame -> DataFrame building blocks (visitor flags, channel
  metrics, replica folding, payment rollups, keyed-table upserts).
* ``sources`` - reading the input tables and topics, writing result tables,
  quarantine tables and batch ledgers.
* ``plans`` - the named batch jobs; each takes ``(spark, data_dir)`` and returns a
  DataFrame.
* ``streaming`` - the Structured Streaming jobs built from the same operators.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
