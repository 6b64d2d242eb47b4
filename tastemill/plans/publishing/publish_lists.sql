SELECT * FROM list_values
