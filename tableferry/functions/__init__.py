"""Column expressions and SQL quoting helpers shared by loads and audits."""
