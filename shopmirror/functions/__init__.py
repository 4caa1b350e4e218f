"""Column expressions: money, calendar periods, text and email addresses."""
