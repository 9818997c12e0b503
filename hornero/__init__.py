"""hornero: Spark jobs for a pizza business's sales, inventory, recipe, order and staff data.

Every operator is a function from DataFrames to DataFrames; the ``plans`` package wires operators
to tables stored as Parquet and the ``streaming`` package keeps a few results current as rows arrive.
"""

__version__ = "0.1.0"
