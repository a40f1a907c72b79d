"""DataFrame-in, DataFrame-out operators of the campaign and its analytics."""
