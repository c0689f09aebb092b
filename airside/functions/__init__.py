"""Column expressions, plus the LDA inference and stemming helpers that run on executors."""
