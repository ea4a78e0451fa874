SELECT layer_name, count(*) AS steps, count(*) FILTER (WHERE status = 'FAILED') AS failed,
  avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_seconds, max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_seconds
FROM load_log GROUP BY layer_name
