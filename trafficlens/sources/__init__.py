"""Inputs and outputs: saved API responses, landed JSON Lines, stored tables,
CSV exports and JDBC tables."""
