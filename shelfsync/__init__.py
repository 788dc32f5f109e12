"""shelfsync: Spark jobs that keep a textbook catalog and a question index consistent.

The package is organised by layer:

* ``functions`` holds Column expressions (id parsing, archive paths, report names, JSON members).
* ``sources`` reads typed tables, parses the index export and the request log, and writes reports.
* ``operators`` holds generic DataFrame operators (key validation, first-per-key lookups,
  null-aware anti joins, remote calls with saved replies, sketches, sampling, graph grouping).
* ``plans`` binds the operators to the catalog, index, history and request tables.
* ``streaming`` runs the same plans continuously over Structured Streaming.
* ``jobs`` exposes every job as a function of ``(spark, root)``, where ``root`` is the folder
  that holds the tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
