"""Column expressions and small NumPy kernels that run inside Spark tasks."""
