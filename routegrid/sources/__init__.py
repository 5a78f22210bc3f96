"""Ride and raw-line sources, result sinks, and replay of stored tables as delivery streams."""
