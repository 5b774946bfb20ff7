"""Reading landed extracts: declared schemas, staging, file landing and JDBC copies."""
