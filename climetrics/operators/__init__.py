"""DataFrame-to-DataFrame operators over observations and zone series."""
