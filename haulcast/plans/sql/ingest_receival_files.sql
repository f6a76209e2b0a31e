SELECT * EXCLUDE (ticket_no) FROM gate_records
