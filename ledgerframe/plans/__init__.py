"""Entry points: jobs over a folder of stored tables, and the jobs that write reports and logs."""
