"""Abstractions for load destinations: catalog tables, the ledger and their warehouse."""
