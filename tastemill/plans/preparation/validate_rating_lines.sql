SELECT * EXCLUDE (file_name) FROM parsed_lines WHERE reason IS DISTINCT FROM 'blank'
