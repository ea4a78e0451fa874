SELECT file_path, arrived_at, line_number, line_text,
  len(string_split(regexp_replace(line_text, '\r$', ''), ',')) AS field_count
FROM feed_lines
WHERE line_number > 1 AND regexp_replace(line_text, '\r$', '') <> ''
  AND len(string_split(regexp_replace(line_text, '\r$', ''), ',')) <> CASE split_part(file_path, '/', 1) WHEN 'orders' THEN 6 ELSE 3 END
