"""Jobs that wire sources and analyses together, and the batch ingest."""
