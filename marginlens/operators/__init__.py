"""DataFrame-to-DataFrame operators; none collects data or loops over companies."""
