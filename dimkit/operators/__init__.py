"""Table-level operators: DataFrames in, DataFrames out, generic over schemas."""
