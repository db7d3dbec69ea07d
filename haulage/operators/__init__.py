"""Operators: DataFrame-to-DataFrame reports, listings, checks and changes over a
bundle of operational tables (``haulage.sources.tables.Tables``)."""
