"""chainweave: EVM block ingestion and chain-quality jobs on Apache Spark.

The library turns recorded JSON-RPC replies (blocks, transactions, logs and
the request log) into typed, exact DataFrames, checks the parent-hash chain,
resolves reorganisations, appends accepted blocks to a height-partitioned
archive with commit records and versioned window snapshots, and reports on
provider health and ingestion progress.

Every public operator is a plain function from DataFrames to a DataFrame, so
it composes with ``DataFrame.transform`` and lets Catalyst plan the work.
"""

__all__ = ["session", "schemas"]
