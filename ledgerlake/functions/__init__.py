"""Column expressions: exact money arithmetic, day arithmetic and text formatting."""
