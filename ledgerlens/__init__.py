"""ledgerlens: validation, risk monitoring, loading and reporting for retail-banking batches on Spark.

Daily batches of customers, devices, accounts, transactions and logins arrive raw. ledgerlens splits
each batch into clean and quarantined rows, raises risk alerts on its transactions, appends the clean
rows and alerts to a constraint-checked store and computes the monitoring reports, all as DataFrame
plans that Spark partitions and shuffles.

Packages:
    functions  column expressions (white-space stripping, amount text, ISO timestamps)
    sources    table readers and writers (Parquet tables, JSON batch folders, the store, JDBC)
    operators  DataFrame -> DataFrame building blocks (quality checks, risk rules, reports, ...)
    plans      whole jobs over a folder of tables (validate, audit, load, the daily run, reports)
    streaming  Structured Streaming versions of the daily run and of live reports
"""

from ledgerlens.schemas import TABLES, TableSpec

__all__ = ["TABLES", "TableSpec"]
