"""Column expressions: time cut-offs, text escaping, templates, codes."""
