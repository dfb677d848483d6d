"""DataFrame-to-DataFrame analytics, each computed per series (market, zone)."""
