"""DataFrame-to-DataFrame operators of the warehouse: checks, staging, keys, dimensions and reports."""
