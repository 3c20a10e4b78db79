"""tiercast: layered, incrementally maintained analytical tables on Apache Spark.

The package keeps bronze, silver and gold tables up to date from batch and
streaming sources using only DataFrames, Spark SQL and Structured Streaming:

* ``functions``  - column expressions (strict date parsing, mark-up, e-mail check)
* ``sources``    - table readers, landing-zone streams and JSON-line ingestion
* ``operators``  - DataFrame -> DataFrame building blocks (quality rules,
  change data capture, latest-per-key, as-of lookups, audits, refresh folds)
* ``streaming``  - runners that attach operators to checkpointed streams
* ``plans``      - end-to-end jobs built from the pieces above
* ``storage``    - the versioned-directory convention used to publish tables
"""

__version__ = "0.1.0"
