-- The delivered lines that would fail a load.
SELECT file_name, line_no, target_table, raw_line, reason FROM checked_lines WHERE reason IS NOT NULL
