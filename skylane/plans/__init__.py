"""End-to-end jobs and the ``(spark, tables_dir)`` entry point of every report."""
