"""linksign: signed-hyperlink classification and link analytics on Spark.

The library reads raw link files (one row per hyperlink between two online
communities, with a sign and 86 packed numeric properties), validates and
parses them with built-in Spark SQL expressions, profiles them, trains and
evaluates sign classifiers with MLlib, evaluates stored prediction runs, and
processes the live link feed with Structured Streaming.

Sub-packages:

* ``functions`` - column expressions: sign and property parsing, name keys.
* ``sources``   - readers for link files (Parquet or tab-separated) and sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks (validation,
  sampling, features, metrics, graph counts, sketches, models).
* ``plans``     - whole jobs over a folder of tables, one function per report.
* ``streaming`` - feed readers, first-delivery tracking and streaming jobs.
"""

__version__ = "0.1.0"
