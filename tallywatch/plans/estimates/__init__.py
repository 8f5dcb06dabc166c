"""Fast approximate results from sketches and samples."""
