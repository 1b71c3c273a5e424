"""operators of feedlake."""
