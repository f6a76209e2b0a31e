SELECT submission_name, file_name, count(row_no) AS n_records, has_id, has_prediction,
       CASE WHEN NOT has_prediction THEN NULL WHEN count(*) FILTER (is_non_numeric) = 0 THEN 'numeric'
            WHEN bool_and(is_boolean) THEN 'boolean' ELSE 'text' END AS prediction_type,
       if(prediction_type = 'text', count(*) FILTER (is_non_numeric), 0) AS n_non_numeric,
       CASE WHEN prediction_type = 'text' THEN min(row_no) FILTER (is_non_numeric) END AS first_bad_row
FROM uploaded_files LEFT JOIN uploaded_records USING (submission_name, file_name)
GROUP BY submission_name, file_name, has_id, has_prediction
