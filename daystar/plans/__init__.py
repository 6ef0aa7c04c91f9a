"""End-to-end jobs and the named warehouse queries built from the operators."""
