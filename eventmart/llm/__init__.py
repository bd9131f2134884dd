"""Operators that turn a web crawl into training data for language models.

Unless documented otherwise, an operator returns one row per input row, including duplicates.
It appends its result columns to the input, replacing any column of the same name.
"""
