"""sinks of quire."""
