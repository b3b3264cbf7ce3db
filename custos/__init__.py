"""custos: governed-data jobs on Apache Spark.

Row-level security and column masking driven by policy tables, entitlement
resolution over grants, ownership and nested groups, upserts and repeatable
file loads, incremental JSON ingestion with schema evolution, table and column
lineage analysis, and audit-log reports.  Every job is a DataFrame or
Structured Streaming plan over Parquet/JSON inputs.

Layout:
    sources/    reading tables and files, loads, exports, versioned writes
    functions/  column expressions shared by the jobs (normalisation, masking, time)
    operators/  DataFrame -> DataFrame building blocks (security, entitlements,
                lineage, audit, mutations, graph closure)
    streaming/  Structured Streaming jobs (bronze ingest, hourly counts, policy feed)
    plans/      end-to-end jobs that read named tables from a folder and run
                one report or transformation
"""

__version__ = "0.1.0"
