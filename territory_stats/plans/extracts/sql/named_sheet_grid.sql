SELECT sheet_id, sheet_name, row_idx, cells FROM sheet_records
