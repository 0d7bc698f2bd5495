"""End-to-end jobs, one function per named query taking (spark, tables_dir)."""
