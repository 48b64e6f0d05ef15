"""Column expressions for business logic shared across jobs. All run natively in the JVM."""
