"""landfall: land, audit and account for raw learning-platform feeds on Spark.

The package is a set of plain DataFrame functions. Sources read the raw tables
(fetched API responses, the append-only ledger, downloaded report files, the
landed raw tree); operators turn them into record tables, contract findings,
paging audits, landing manifests and run statuses; plans compose operators into
the daily ingestion jobs; streaming runs the same work incrementally.
"""

__all__ = ["session"]
