"""sources of feedlake."""
