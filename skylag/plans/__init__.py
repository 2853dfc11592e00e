"""End-to-end jobs and reports of (spark, tables_dir), built from the operators."""
