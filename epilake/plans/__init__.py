"""The named jobs: each is a function of ``(spark, source_dir)`` returning a
DataFrame, with its reference SQL stated beside it where the result is exact."""
