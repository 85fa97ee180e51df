"""Column expressions shared by the operators: time arithmetic and labels."""
