SELECT * FROM ($bucket_records)
