"""End-to-end plans: the paralog filter, diversity report and whole runs."""
