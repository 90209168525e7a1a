"""The analyses, each a function from the table bundle to a DataFrame."""
