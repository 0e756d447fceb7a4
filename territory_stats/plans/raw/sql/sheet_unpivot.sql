SELECT sheet_id, row_idx, col_idx, area_code, area_label, column_name, cell_text FROM headed_cells
