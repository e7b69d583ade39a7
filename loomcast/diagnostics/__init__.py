"""Data profiling and root-cause analysis of unexpectedly low forecasts."""
