"""Column expressions: codecs, time arithmetic and payload parsing."""
