"""Pipeline steps that run standalone on a data directory, for tracing where a value originates or is dropped."""
