SELECT sheet_id, row_idx, sheet_name, written_code, area_label FROM headed_records
