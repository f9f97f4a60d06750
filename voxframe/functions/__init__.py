"""Column expressions. Every function here maps Columns to a Column and runs
inside Spark's JVM (no Python UDF), so it fuses into whole-stage code and also
works on streaming DataFrames."""
