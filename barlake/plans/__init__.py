"""Jobs: each reads the stored tables under a base folder and runs operators.

A job has the signature ``(spark, base, **params) -> DataFrame``.
"""
