"""Find source tables and read them as transactions."""
