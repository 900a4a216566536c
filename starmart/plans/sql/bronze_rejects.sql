SELECT file_name, line_no, source_name, line_text, verdict AS reason
FROM judged_lines WHERE verdict NOT IN ('accepted', 'skipped')
