"""Source system readers, and I/O for inbound and outbound files."""
