"""Reading raw exports against declared schemas, and the warehouse of stored tables."""
