"""Jobs over a folder of tables. Each query function takes ``(spark, root)``."""
