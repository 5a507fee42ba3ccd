"""Source tables: declared schemas, loading, validation and the sinks the jobs write to."""
