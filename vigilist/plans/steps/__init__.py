"""Individual sync and investigation steps, exposed as standalone queries.

Use these to debug why a name is unexpectedly on or missing from a watchlist by inspecting the
output of a single filter, join, conversion or merge action.
"""
