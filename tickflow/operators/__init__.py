"""Core DataFrame-to-DataFrame transformations, with no I/O."""
