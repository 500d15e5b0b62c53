"""Column expressions: time parsing and rendering, alert rules and messages."""
