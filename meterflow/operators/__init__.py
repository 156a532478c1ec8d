"""DataFrame-to-DataFrame operators for readings and text."""
