"""Table I/O for files, databases, versioned storage and scratch space."""
