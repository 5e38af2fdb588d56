"""Column expressions: price text parsing, capture-time parsing, text helpers, HTML selection."""
