"""plans of feedlake."""
