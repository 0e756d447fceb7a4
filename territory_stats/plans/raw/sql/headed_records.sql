-- The records between each sheet's fourth record and its last four.
SELECT record.*, head.cells AS header,
       record.cells[list_position(head.cells, 'Code')] AS written_code,
       record.cells[list_position(head.cells, 'Libellé')] AS area_label,
       if(length(written_code) = 1, '0' || written_code, written_code) AS area_code
FROM sheet_records AS record JOIN sheet_records AS head USING (sheet_id)
WHERE head.row_idx = 3 AND record.row_idx > 3 AND record.row_idx < record.record_count - 4
