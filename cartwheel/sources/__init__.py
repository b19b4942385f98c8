"""Reading the raw tables and seeds, parsing payloads, and the table stores jobs write."""
