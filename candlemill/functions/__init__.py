"""Column expressions, plus one small helper that runs per row in Python."""
