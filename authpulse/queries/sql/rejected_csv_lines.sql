SELECT line_id, file_name, line_no, line_text, problem, bad_column
FROM {split_csv_lines}
WHERE is_data AND problem IS NOT NULL
