"""Reading tables and topics, and writing sinks."""
