"""Invoice documents: the template, versioning, validation, flattening and profiling."""
