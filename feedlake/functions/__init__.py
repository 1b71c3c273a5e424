"""functions of feedlake."""
