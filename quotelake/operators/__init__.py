"""DataFrame operators of the quote pipeline, grouped by layer."""
