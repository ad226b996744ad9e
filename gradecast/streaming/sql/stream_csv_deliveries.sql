-- Uses: judged_lines
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status IN ('header', 'blank')) AS n_skipped,
       count(*) FILTER (status NOT IN ('ok', 'header', 'blank')) AS n_rejected,
       min(line_no) FILTER (status NOT IN ('ok', 'header', 'blank')) AS first_rejected_line
FROM judged_lines
GROUP BY ALL
