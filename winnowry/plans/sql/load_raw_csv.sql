SELECT feed, file_name, record_no, fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3,
       fields[4] AS field_4
FROM whole_file_records
