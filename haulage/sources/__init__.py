"""Sources and sinks: declared schemas, snapshot reading, the raw API log, older table
layouts, the relational database, display formatting and BI export."""
