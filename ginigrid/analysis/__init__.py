"""Inequality measures, implemented as transformations of cleaned DataFrames.

Arguments with the same name share a schema throughout this package:

- ``households``: :func:`ginigrid.sources.survey.households`
- ``incomes``: :func:`ginigrid.analysis.observed.income_tally`
- ``counties``: :func:`ginigrid.sources.county_bins.aggregate_county_counts`
- ``tracts``: :func:`ginigrid.sources.tracts.get_current_tracts`
"""
