SELECT rank() OVER (ORDER BY end_time DESC) AS position, * FROM load_log
