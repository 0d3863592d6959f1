"""Column expressions that run entirely in the JVM and return null for unparseable input."""
