"""Table-level operators over a ``Catalog`` or DataFrames, each with its result also stated as SQL."""
