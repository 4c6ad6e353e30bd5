"""DataFrame-to-DataFrame operators of the trending-video pipeline."""
