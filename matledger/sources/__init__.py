"""Table sources and sinks: folders, the warehouse, CSV worksheets and JDBC."""
