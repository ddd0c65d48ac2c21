"""Column expressions for trip timestamps, points, keys and validation rules. All run in the JVM."""
