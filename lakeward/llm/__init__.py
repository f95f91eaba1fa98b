"""Text preparation for language model training: extract, filter, deduplicate, tokenise and pack.

The subpackage is optional. Nothing else in the library imports it.
"""
