"""lakeferry: incremental listing-to-lake file ingestion on Apache Spark.

A listing page links to downloadable files.  lakeferry turns captures of such
pages into link records, decides which files are new against a file ledger,
fetches and stages them on the executors, publishes the staged files to a lake
bucket and keeps the ledger current.  Every step is a DataFrame operator, so the
same code serves one page or billions of them.

Sub-packages:

* ``functions``  - Column expressions (name cleaning, href rules, paths, LIKE).
* ``operators``  - DataFrame -> DataFrame steps (links, ledger, transfer, reports).
* ``sources``    - table readers, the HTML anchor scanner, transports and file I/O.
* ``plans``      - end-to-end batch jobs composed from the operators.
* ``streaming``  - Structured Streaming versions of the jobs.

``python -m lakeferry`` runs an ingestion, a backfill or a report from the
command line.
"""

__version__ = "0.1.0"
