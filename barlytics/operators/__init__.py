"""Calculations from DataFrames to DataFrames. They expect a session whose time zone is UTC."""
