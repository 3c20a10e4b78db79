"""End-to-end jobs.

Every job reads its sources from a folder of tables (or a landing folder for
streaming jobs), writes what it stores below a target folder, and returns
its main result as a DataFrame.  The functions taking only
``(spark, source_dir)`` run a job in a fresh folder below the session's
shared work folder (``spark.checkpoint.dir``) and return its result; they
are what the command line runs.
"""
