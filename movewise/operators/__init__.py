"""DataFrame-to-DataFrame operators: preparation, resolution, scoring, profiling, clustering."""
