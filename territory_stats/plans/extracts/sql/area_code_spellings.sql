SELECT sheet_name, area_code, written_code, count(*) AS records
FROM headed_records WHERE trim(written_code, ' ') <> '' GROUP BY ALL
