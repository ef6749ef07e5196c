"""End-to-end plans: each function reads the source tables from a folder and
returns the DataFrame of one report or load, ready to be written or shown."""
