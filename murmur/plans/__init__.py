"""The named jobs.  Each is a function ``(spark, base_dir) -> DataFrame``
reading the stored tables found in ``base_dir``."""
