"""Column expressions for timestamps, exact statistics, monetary amounts and labels."""
