"""Jobs: each takes a Spark session and a snapshot folder and returns a DataFrame."""
