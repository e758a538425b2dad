"""labelsieve: cleaning and validation of image-label deliveries on Spark.

Subpackages: ``functions`` (column expressions for the key rules and CSV
records), ``sources`` (table, record and file readers), ``operators``
(filters, counts, checks, audits), ``sinks`` (CSV/Parquet, versioned runs,
latest snapshot, validation log), ``plans`` (jobs and end-to-end runs) and
``streaming`` (restartable streaming jobs).
"""

__version__ = "0.1.0"
