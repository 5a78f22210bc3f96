"""DataFrame-to-DataFrame operators: cells, windows, rankings, lateness, update-log reductions, approximations."""
