"""Column expressions and per-group kernels shared by the operators."""
