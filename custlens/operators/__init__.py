"""Core analytics as DataFrame-to-DataFrame transformations, independent of storage paths."""
