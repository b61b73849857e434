"""Column expressions shared by the operators (text folding, dates, HTML helpers)."""
