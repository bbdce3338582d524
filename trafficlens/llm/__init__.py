"""Preparing text for language-model training: quality rules, deduplication,
decontamination, page extraction, URL filtering and tokenising.

Every operator takes DataFrames and returns DataFrames. Rows with a NULL text
count as empty texts, and extra input columns never collide with the columns
an operator computes.
"""
