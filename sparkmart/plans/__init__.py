"""Multi-step jobs that read inputs by path and publish their results.

Jobs that write output take a ``target`` directory. Without one, they perform a dry run, doing all
their work in scratch space that lasts until the application ends. Jobs that need a warehouse and
a second input read that input from the warehouse directory unless it is specified.
"""
