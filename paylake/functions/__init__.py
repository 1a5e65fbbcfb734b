"""Column expressions and schemas shared by batch and streaming code."""
