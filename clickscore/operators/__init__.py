"""DataFrame-to-DataFrame building blocks that serve both batch and streaming input."""
