"""Column expressions shared by the operators: keyed randomness, text, dates,
vectors and distribution functions."""

from kestrel.functions.keyed import keyed_bucket, keyed_uniform, keyed_uniform_sql

__all__ = ["keyed_uniform", "keyed_bucket", "keyed_uniform_sql"]
