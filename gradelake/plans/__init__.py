"""The exam service's jobs and reports, organized by subject area.

Each subpackage has a ``queries`` module of ``(spark, folder) -> DataFrame`` functions that run one
job over a folder of tables. Jobs write their tables to a scratch folder, so a query never
modifies its input. The subpackage's ``sql`` folder contains the equivalent DuckDB queries.
"""
