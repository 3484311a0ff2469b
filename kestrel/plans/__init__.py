"""Jobs over the raw tables.  Each job is a function ``(spark, root) -> DataFrame``."""
