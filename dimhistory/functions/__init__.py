"""Column expressions and projections that run entirely in the JVM without a shuffle."""
