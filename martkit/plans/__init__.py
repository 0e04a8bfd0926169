"""Ready-made jobs over a catalog folder, each a function of ``(spark, source_dir)``."""
