"""Column-level functions: decoding, JSON envelope access, float conversion and line formatting."""
