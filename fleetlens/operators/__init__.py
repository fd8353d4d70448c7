"""Analyses: each takes a canonical sample DataFrame and returns a lazy DataFrame."""
