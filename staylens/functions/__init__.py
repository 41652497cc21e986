"""Column expressions and distribution functions shared by the operators."""
