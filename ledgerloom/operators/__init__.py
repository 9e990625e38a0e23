"""DataFrame-to-DataFrame operators: selection, catalog, decoding, analyses."""
