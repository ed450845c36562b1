-- uses: judged_lines
SELECT file_path, line_no, reason, line_text FROM judged_lines WHERE reason IS NOT NULL
