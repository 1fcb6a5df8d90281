"""Load planning: partition layouts, control rows, schema changes and dry runs."""
