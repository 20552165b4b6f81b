"""End-to-end jobs: each is ``job(spark, data_dir) -> DataFrame`` over the captured tables."""
