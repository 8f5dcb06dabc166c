"""The daily-count detector and its intermediate results."""
