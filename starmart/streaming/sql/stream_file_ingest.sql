SELECT file_name, source_name, count(*) AS lines_read,
    count(*) FILTER (verdict = 'accepted') AS rows_loaded,
    count(*) FILTER (verdict IN ('field_count', 'bad_value', 'too_long')) AS rows_rejected,
    count(*) FILTER (verdict = 'skipped') AS lines_skipped
FROM judged_lines GROUP BY ALL
