"""Jobs that write data: loads, merges, logs and reports."""
