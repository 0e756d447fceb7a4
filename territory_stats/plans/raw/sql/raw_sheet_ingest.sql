SELECT sheet_id, row_idx, file_name, sheet_name, cells FROM sheet_records
