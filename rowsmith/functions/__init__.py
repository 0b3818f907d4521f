"""Column expressions shared by the jobs (money, dates, text)."""
