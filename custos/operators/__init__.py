"""DataFrame -> DataFrame building blocks: security views, entitlements,
lineage, audit reports and analytics, mutations and graph closure."""
