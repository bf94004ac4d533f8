"""Generic DataFrame transformations for any keyed table."""
