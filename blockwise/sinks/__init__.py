"""Writers: catalog tables, month-partitioned upserts, sorted layouts, CSV snapshots and JDBC."""
