SELECT (row_number() OVER (ORDER BY row_id))::INT AS row_no, * FROM insured_people ORDER BY row_id LIMIT 20
