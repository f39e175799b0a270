"""Named jobs: each reads the stored tables below a base folder and returns its result.

Every job is a function ``(spark, base_dir) -> DataFrame`` built from the operators, so it can be
collected, written or explained like any DataFrame.
"""
