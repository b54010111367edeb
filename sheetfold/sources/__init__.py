"""Inputs and outputs: the landing tables, release selection from the listing, and dataset sinks."""
