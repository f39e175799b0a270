"""DataFrame-to-DataFrame operators over readings, lines and tokens."""
