SELECT file_id, line_no, fault, line FROM export_records WHERE fault IS NOT NULL
