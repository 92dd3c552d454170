"""Named reports and jobs that read a folder of tables: ``fn(spark, base_dir) -> DataFrame``."""
