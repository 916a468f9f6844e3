"""Query functions ``f(spark, data_dir) -> DataFrame`` wiring tables to operators."""
