"""Sources and sinks: LAS folders, the sample topic, daily tables, JDBC."""
