"""Jobs: chains of operators that read the source tables from a folder and write their results."""
