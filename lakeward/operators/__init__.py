"""Load operators: row numbering, cleaning, casting, validation, merging, catalog registration."""
