"""streaming of feedlake."""
