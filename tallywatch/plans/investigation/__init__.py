"""Jobs that produce evidence and leads for analysts investigating anomalies."""
