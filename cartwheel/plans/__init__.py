"""Jobs over a folder of raw tables: each function takes (spark, tables_dir)."""
