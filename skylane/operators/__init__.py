"""DataFrame-to-DataFrame operators over flights, airports and the feed."""
