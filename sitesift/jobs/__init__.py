"""Jobs: each takes a session and the folder of working tables and returns a DataFrame."""
