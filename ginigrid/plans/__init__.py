"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A plan only wires raw tables into :mod:`ginigrid.analysis` and :mod:`ginigrid.models`. Queries that
can be expressed in SQL have a SQL file of the same name alongside them; see
:mod:`ginigrid.sql_definitions`.
"""
