"""sparkbooks: double-entry accounting analytics on Apache Spark.

Postings from many household books are merged into a current ledger,
classified, summed by month and turned into income statements, balance
sheets, net-worth series and burn-rate reports. Loaders turn CSV exports,
plain-text journals and JSON recurrence rules into postings; projections
turn rules into budgets. Everything is a DataFrame transformation built from
Spark's own expressions, with exact decimal arithmetic.
"""

__version__ = "0.1.0"
