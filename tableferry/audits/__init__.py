"""Read-only, warehouse-wide audits of the ledger, catalog and storage."""
