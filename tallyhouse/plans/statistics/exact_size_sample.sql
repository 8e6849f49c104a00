SELECT row_id, (row_number() OVER (ORDER BY md5('0:' || row_id)))::INT AS draw_no, * EXCLUDE (row_id)
FROM insured_people
QUALIFY draw_no <= 140
