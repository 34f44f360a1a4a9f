"""Jobs: each reads the five tables from a folder and runs one analysis end to end."""
