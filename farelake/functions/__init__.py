"""Column expressions for money, wall-clock time, calendar months, hashes and constant vectors."""
