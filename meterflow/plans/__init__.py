"""Named jobs over the raw tables, each a function of (spark, table folder)."""
