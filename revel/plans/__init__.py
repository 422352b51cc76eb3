"""Entity jobs, the wide review table, the end-to-end flow and reports."""
