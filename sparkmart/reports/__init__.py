"""Business reporting queries over the warehouse.

Every query takes a session and a warehouse (a path or an open instance) and returns a DataFrame.
A query includes only fact rows whose foreign keys have a match in the dimensions that it uses.
"""
