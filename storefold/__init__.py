"""storefold: a retail warehouse built from Spark DataFrames.

Raw landing logs of a web shop, a payment processor and an ERP are cleansed
into staging tables, rolled up into order, customer and stock metrics, and
published as a star schema of customer, product and date dimensions with order,
payment and inventory facts. Incremental loads, type-2 history, data-quality
tests and streaming variants of the keyed loads sit on the same operators.

Layout:

* ``sources``   explicit raw schemas, readers, reference lookups and sinks
* ``functions`` column expressions (money, keys, labels, dates)
* ``operators`` reusable table transforms (current versions, incremental
  loads, type-2 history, data-quality checks, sketches)
* ``plans``     the warehouse models, each a function of DataFrames
* ``jobs``      runnable jobs that read a source folder and return or write tables
* ``streaming`` Structured Streaming versions of the keyed loads
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
