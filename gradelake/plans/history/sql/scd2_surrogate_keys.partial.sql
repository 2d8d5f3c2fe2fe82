SELECT student_id, start_date, end_date, is_current FROM student_history
