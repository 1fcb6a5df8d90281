"""Data sources: relational databases, file extracts and warehouse metadata."""
