"""Column-level helpers. Every helper returns a built-in Spark expression,
so it stays inside whole-stage code generation."""
