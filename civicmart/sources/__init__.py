"""Sources and sinks: table loading, JSON response pages, HTML tables, CSV files, the REST API."""
