"""Column expressions shared by the operators: text keys, statistics and calendar parts."""
