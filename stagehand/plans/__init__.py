"""Jobs and reports: loads, transfers, and one (spark, data_dir) entry point per report or job."""
