SELECT src_pos, file_month, PULocationID, total_amount FROM trip_records WHERE file_month = '2024-12'
