"""Column expressions: payload checks, search patterns, ID checks, answers, HTML."""
