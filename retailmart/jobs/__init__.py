"""Jobs that write to the warehouse. Each is safe to rerun, even after an interruption."""
