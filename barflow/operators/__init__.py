"""DataFrame-to-DataFrame transformations. None of them writes to a table.

Missing values must be represented as nulls. The readers guarantee this; pass any other DataFrame
through :func:`barflow.operators.conform.nullify_non_finite` first.
"""
