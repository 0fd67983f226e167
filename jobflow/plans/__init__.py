"""End-to-end jobs. Each takes a session and the folder of base tables and
returns the job's result as a DataFrame."""
