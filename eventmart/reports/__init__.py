"""Exact reports over the detail and summary layers. Each takes DataFrames and returns one."""
