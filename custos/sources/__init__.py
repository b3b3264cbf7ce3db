"""Reading and writing tables and files: table folders, loads with a ledger,
JSON exports, versioned (atomically published) tables, lineage-logging writes,
file layout planning and compaction."""
