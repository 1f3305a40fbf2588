"""Analytics on the employee-reviewer graph."""
