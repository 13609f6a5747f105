"""DataFrame-to-DataFrame operators over landed, silver and gold rows."""
