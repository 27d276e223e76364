"""Column expressions: geometry, projection and tag rules."""
