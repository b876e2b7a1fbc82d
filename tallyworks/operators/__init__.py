"""Generic operators, independent of the log and register schemas. Each takes and returns DataFrames."""
