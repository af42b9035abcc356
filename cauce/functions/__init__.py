"""Column expressions shared by the operators: text cleaning, parsing, rounding
and compounding. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
