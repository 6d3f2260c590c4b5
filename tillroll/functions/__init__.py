"""Column expressions that define the business rules shared by batch and streaming jobs."""
