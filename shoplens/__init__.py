"""shoplens: retail analytics on Spark DataFrames.

Every report is a function that takes a :class:`~shoplens.sources.RetailTables`
bundle (the eight retail tables as DataFrames) and returns a lazy DataFrame.
Nothing is collected to the driver; Catalyst plans each report as one job.
"""

from shoplens.sources.tables import RetailTables

__all__ = ["RetailTables"]
