"""DataFrame-to-DataFrame operators of the catchment workflow.

Operators take key, time and value column names as arguments, with the
workflow's own names as defaults, and never collect data rows to the driver.
"""
