SELECT f.run_id, f.layer_name, f.error_message, f.start_time, f.end_time,
  (SELECT min(s.end_time) FROM load_log s WHERE s.layer_name = f.layer_name AND s.status = 'SUCCESS' AND s.end_time > f.end_time) AS recovered_at
FROM load_log f WHERE f.status = 'FAILED'
