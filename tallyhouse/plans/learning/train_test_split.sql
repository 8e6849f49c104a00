SELECT specimen_id, label,
    if(5 * row_number() OVER (ORDER BY md5('271:' || specimen_id)) <= 4 * count(*) OVER (), 'train', 'test') AS subset
FROM specimens
