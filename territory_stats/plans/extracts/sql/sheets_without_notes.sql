SELECT sheet_id, row_idx, cells FROM sheet_records WHERE row_idx < record_count - 4
