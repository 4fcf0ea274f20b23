"""Column expressions shared by the operators: money, time, lock rules and strict text parsing."""
