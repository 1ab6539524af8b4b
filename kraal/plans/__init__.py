"""Jobs of (spark, root): read the raw warehouse tables under ``root`` and run one report.

Each module also holds reference SQL for its reports, written for DuckDB over
the same raw tables (one view per table name). The test suite runs both and
compares the results.
"""
