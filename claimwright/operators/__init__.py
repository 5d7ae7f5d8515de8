"""DataFrame -> DataFrame building blocks.  Each mutation returns the next
version of a table instead of changing stored rows in place."""
