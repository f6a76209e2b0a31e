SELECT * FROM feature_rows
