"""Batch jobs and reports. Each ``run_*``/report function takes (spark, tables_dir)."""
