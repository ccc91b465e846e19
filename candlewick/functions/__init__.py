"""Column expressions and series helpers shared by the operators."""
