"""Column expressions shared by the jobs (all JVM-side, inside whole-stage codegen)."""
