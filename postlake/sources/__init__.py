"""Sources and sinks: the input table folder, the Parquet store and JDBC."""
