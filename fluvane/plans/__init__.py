"""Jobs organized by subject area.

In each package, `queries` defines the `(spark, data_dir) -> DataFrame` entry points, `sql`
provides the reference SQL used by the tests, and the other modules implement the transformations
on DataFrames and warehouse tables.
"""
