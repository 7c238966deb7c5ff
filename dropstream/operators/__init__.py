"""DataFrame -> DataFrame transforms. Each accepts batch and streaming input."""
