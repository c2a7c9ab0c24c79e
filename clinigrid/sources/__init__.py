"""Sources and sinks: hospital tables, JDBC, the source catalog, the resource store and vector tables."""
