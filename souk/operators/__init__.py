"""DataFrame-to-DataFrame steps that the pipelines are built from."""
