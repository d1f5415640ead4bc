"""Column expressions for flags, codes and check verdicts."""
