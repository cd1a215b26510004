"""DataFrame operators. Each takes and returns DataFrames and runs on the executors."""
