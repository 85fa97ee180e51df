"""Reading the plant tables and storing results."""
