"""Jobs: each reads the stored tables under a base folder and returns a DataFrame.

Every job function takes ``(spark, base_dir)`` and is built from DataFrame-level
functions of the same module, which take and return DataFrames and can be
reused on other inputs.
"""
