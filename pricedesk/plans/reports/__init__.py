"""Jobs that build, publish, reprocess and monitor the price report."""
