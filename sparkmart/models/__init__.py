"""Lightweight, reproducible models built on the warehouse.

Spark aggregates order lines into sufficient statistics and applies the fitted model. NumPy only
operates on arrays whose size is fixed or bounded by the date range.
"""
