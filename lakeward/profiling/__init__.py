"""Reports on data issues that permissive, positional loading hides. None modifies a lake table."""
