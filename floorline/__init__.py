"""floorline: marketplace price-floor compliance and ledger extraction on Spark.

The package is organised by layer:

* ``functions``  - column expressions (date parsing, group splitting, severity, ledger grammar).
* ``sources``    - declared schemas, table readers, text readers and sinks.
* ``operators``  - DataFrame-to-DataFrame building blocks (islands, as-of attribution, streaks).
* ``plans``      - end-to-end jobs; each has a DataFrame-level function and a runner that
                   takes a folder of tables.
* ``streaming``  - Structured Streaming versions of the ingest and state jobs.
"""

__version__ = "0.1.0"
