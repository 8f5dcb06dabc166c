"""Quality checks for the input data and the anomalies detected in it."""
