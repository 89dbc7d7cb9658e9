"""Jobs that write to the warehouse. Each job logs its run and is idempotent."""
