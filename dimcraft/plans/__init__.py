"""Jobs over the raw tables: one function per query, taking ``(spark, source_dir)``."""
